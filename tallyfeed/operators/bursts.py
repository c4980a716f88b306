"""Bursts of ratings: stretches of time in which an episode is rated again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.keyed import KEY

# A burst goes on while the next message comes within this time, in microseconds.
PAUSE = 3_600_000_000


def stretches(records: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Messages of an episode within the same half of a ``pause``, as one row each: first_at, last_at, messages.

    They are in one burst anyway, and Spark adds them up before the shuffle, so an episode
    with very many messages sends no more rows than the calendar has half pauses.
    """
    slot = F.floor(F.unix_micros("created_at") / (pause // 2)).alias("_slot")
    times = F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    return records.groupBy(*KEY, slot).agg(*times, F.count(F.lit(1)).alias("messages")).drop("_slot")


def merged(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Joins stretches of an episode with no more than a ``pause`` between them; parts may overlap and come in any order."""
    # Spark also joins sessions when one begins just where the other ends.
    length = F.unix_micros("last_at") - F.unix_micros("first_at") + pause
    session = F.session_window("first_at", F.concat(length.cast("string"), F.lit(" microseconds")))
    return parts.groupBy(*KEY, session).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages")
    ).select(*KEY, "first_at", "last_at", "messages")
