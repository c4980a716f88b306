"""How keys changed over the log: versions, overwrites, corrections, conflicts.

Per-key order comes from ``ordered_scan``, which spreads even a single very
busy key over many tasks instead of sorting it in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.functions.calendar import utc_day
from tallyfeed.operators.keyed import KEY
from tallyfeed.operators.ordered import ordered_scan

# Records from which on a key is spread over several tasks.
BUSY = 1_000_000


def rating_history(records: DataFrame) -> DataFrame:
    """Every distinct version of every key in arrival order, with version number and final flag.

    ``records`` holds one row per message (program, season, episode, rating, seq).
    """
    scanned = ordered_scan(records.select(*KEY, "rating", "seq"), ["seq"], [("count", None, "_before")], group_cols=KEY)
    counts = scanned.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_versions"))
    version = (F.col("_before") + 1).cast("int")
    return scanned.join(counts, list(KEY)).select(
        *KEY, "seq", "rating", version.alias("version"), (version == F.col("_versions")).alias("final")
    )


def overwrite_counts(records: DataFrame) -> DataFrame:
    """Keys written more than once: versions, distinct ratings and the final rating."""
    per_key = records.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.max_by("rating", "seq").alias("final_rating"),
    )
    return per_key.where(F.col("versions") > 1)


def corrections_by_day(base: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC day of valid messages: messages and those that changed a key's previous rating.

    ``records`` carries ``created_at``; the base table's rows take part only
    as predecessors.
    """
    rows = base.select(*KEY, "rating", "seq", F.lit(None).cast("date").alias("day")).unionByName(
        records.select(*KEY, "rating", "seq", utc_day(F.col("created_at")).alias("day"))
    )
    scanned = ordered_scan(
        rows, ["seq"], [("count", None, "_before"), ("last", "rating", "_prev")], group_cols=KEY
    )
    corrected = (F.col("_before") > 0) & ~F.col("rating").eqNullSafe(F.col("_prev"))
    return (
        scanned.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(corrected, F.lit(1))).alias("corrections"))
    )


def _with_previous(records: DataFrame, busy: int) -> DataFrame:
    """Adds ``_prev`` and ``_prev_seq``, the rating and seq of the key's record before; null for its first.

    A key with more than ``busy`` records is put in order by many tasks, the others by one each.
    """
    in_order = Window.partitionBy(*KEY).orderBy("seq")
    alone = lambda rows: rows.select("*", *(F.lag(c).over(in_order).alias(to) for c, to in (("rating", "_prev"), ("seq", "_prev_seq"))))
    counts = records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy)
    keys = counts.select(*KEY).collect()
    if not keys:
        return alone(records)
    found = F.broadcast(records.sparkSession.createDataFrame(keys, records.select(*KEY).schema))
    scans = [("last", "rating", "_prev"), ("last", "seq", "_prev_seq")]
    spread = ordered_scan(records.join(found, list(KEY), "left_semi"), ["seq"], scans, group_cols=KEY)
    return alone(records.join(found, list(KEY), "left_anti")).unionByName(spread)


def rating_changes(before: DataFrame, records: DataFrame, busy: int = BUSY) -> DataFrame:
    """The records that add a key or change its rating when applied in ``seq`` order.

    ``before`` is the keyed table as it stands, ``records`` one row per message.
    Adds ``action`` (insert or update) and ``old_rating`` to the records' columns.
    Records that are not newer than their key's stored row change nothing.
    """
    stored = before.select(*KEY, F.col("rating").alias("_stored"), F.col("seq").alias("_stored_seq"))
    scanned = _with_previous(records, busy).join(stored, list(KEY), "left").where("_stored_seq IS NULL OR seq > _stored_seq")
    # A record before this one counts only if it was newer than the stored row, too.
    follows = F.col("_prev_seq").isNotNull() & (F.col("_stored_seq").isNull() | (F.col("_prev_seq") > F.col("_stored_seq")))
    known = follows | F.col("_stored_seq").isNotNull()
    old = F.when(follows, F.col("_prev")).otherwise(F.col("_stored"))
    return (
        scanned.withColumn("action", F.when(known, "update").otherwise("insert"))
        .withColumn("old_rating", old)
        .where((F.col("action") == "insert") | ~F.col("rating").eqNullSafe(F.col("old_rating")))
        .select(*records.columns, "action", "old_rating")
    )


def topic_conflicts(records: DataFrame, live: str = "ratings", backfill: str = "ratings-backfill") -> DataFrame:
    """Keys whose latest live and latest backfill ratings differ, with the later topic as winner."""
    topic = F.col("topic")
    per_key = records.where(topic.isin(live, backfill)).groupBy(*KEY).agg(
        F.max_by("rating", F.when(topic == live, F.col("seq"))).alias("live_rating"),
        F.max(F.when(topic == live, F.col("seq"))).alias("_live_seq"),
        F.max_by("rating", F.when(topic == backfill, F.col("seq"))).alias("backfill_rating"),
        F.max(F.when(topic == backfill, F.col("seq"))).alias("_backfill_seq"),
    )
    both = F.col("_live_seq").isNotNull() & F.col("_backfill_seq").isNotNull()
    return per_key.where(both & ~F.col("live_rating").eqNullSafe(F.col("backfill_rating"))).select(
        *KEY,
        "live_rating",
        "backfill_rating",
        F.when(F.col("_live_seq") > F.col("_backfill_seq"), F.lit(live)).otherwise(F.lit(backfill)).alias("winner"),
    )
