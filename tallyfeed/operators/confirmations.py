"""Which live ratings a backfill confirms: equal ratings of an episode within a day before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.calendar import MICROS_PER_DAY
from tallyfeed.operators.keyed import KEY

RECORD = (*KEY, "rating")


def with_day(records: DataFrame) -> DataFrame:
    """Adds ``day``, the days from 1970 to ``created_at``."""
    return records.withColumn("day", F.floor(F.unix_micros("created_at") / MICROS_PER_DAY))


def confirmed(backfill: DataFrame, live: DataFrame) -> DataFrame:
    """Pairs (seq, live_seq, program, season, episode, rating) of equal records, the live one up to 24 hours earlier.

    Both sides have seq, the record, created_at and day. Records are joined by day, too, so
    that a rating given again and again meets only those of two days.
    """
    days = F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day")
    asked = backfill.select("seq", *RECORD, F.unix_micros("created_at").alias("_at"), days)
    there = live.select(F.col("seq").alias("live_seq"), *RECORD, F.unix_micros("created_at").alias("_live_at"), "day")
    ago = F.col("_at") - F.col("_live_at")
    return asked.join(there, [*RECORD, "day"]).where(ago.between(0, MICROS_PER_DAY)).select("seq", "live_seq", *RECORD)
