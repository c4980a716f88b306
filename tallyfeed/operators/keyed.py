"""The keyed table: the latest row per key, built from appended changes.

A keyed table holds one row per key (program, season, episode by default).
Writes only ever append rows tagged with their arrival position ``seq``; the
current table is the highest-``seq`` row of each key. This makes an upsert
an append, a replay of the same rows a no-op, and the read a single
aggregation: ``max_by`` combines rows map-side before the shuffle, so a busy
key sends one partial row per task instead of all its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions import records as R
from tallyfeed.operators.messages import with_fields

KEY = ("program", "season", "episode")
VALUES = ("rating",)
ORDER = "seq"
TABLE_COLUMNS = (*KEY, *VALUES, ORDER)


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str] = KEY,
    values: Sequence[str] = VALUES,
    order: str = ORDER,
) -> DataFrame:
    """One row per key: the values of the row with the highest ``order``.

    Rows that share both key and order must be copies of each other; then
    the result does not depend on how many copies arrive or in what order.
    """
    aggs = [F.max_by(v, order).alias(v) for v in values] + [F.max(order).alias(order)]
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *values, order)


def latest_and_rejected(log: DataFrame) -> DataFrame:
    """The latest valid record of each key and every message that fails validation, in one pass over the log.

    Columns: those of the keyed table, ``value`` and ``reason``. Both are null for
    records. In rejected messages, one row per ``seq``, only ``seq`` and these two count.
    """
    rejected = F.col("reason").isNotNull()
    staged = with_fields(log.select(ORDER, "value")).select(
        *R.typed_columns(F.col("_fields")), ORDER, "reason",
        F.when(rejected, F.col(ORDER)).alias("rejected"), F.when(rejected, F.col("value")).alias("value"),
    )
    # Texts are grouping columns, as aggregates of texts would sort every row.
    return latest_by_key(staged, (*KEY, "rejected", "value", "reason")).select(*TABLE_COLUMNS, "value", "reason")


def table_rows(df: DataFrame, keys: Sequence[str] = KEY, values: Sequence[str] = VALUES, order: str = ORDER) -> DataFrame:
    """Just the key, value and order columns, in table order."""
    return df.select(*keys, *values, order)


def upsert(table: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY, values: Sequence[str] = VALUES, order: str = ORDER) -> DataFrame:
    """The table after a batch: per key the row with the highest order wins.

    New keys are inserted, older rows are overwritten, and rows that are not
    newer than the table change nothing, so applying a batch twice gives the
    same table.
    """
    cols = (*keys, *values, order)
    return latest_by_key(table.select(*cols).unionByName(batch.select(*cols)), keys, values, order)


def keyed_table(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The stored table with the records applied: (program, season, episode, rating, seq)."""
    return upsert(snapshot, records)


def as_of(snapshot: DataFrame, records: DataFrame, before_seq) -> DataFrame:
    """The table as it stood when only records with ``seq < before_seq`` were applied."""
    return upsert(snapshot, records.where(F.col(ORDER) < F.lit(before_seq)))


def compare_with_base(base: DataFrame, records: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key of base or records: what the base held and what the table holds after the records.

    Columns: keys, ``in_base``, ``in_records``, ``old_rating``, ``old_seq``,
    ``rating`` and ``seq``. One aggregation, one shuffle, no join.
    """
    src = F.col("_src")
    tagged = (
        base.select(*keys, "rating", ORDER, F.lit(0).alias("_src"))
        .unionByName(records.select(*keys, "rating", ORDER, F.lit(1).alias("_src")))
    )
    return tagged.groupBy(*keys).agg(
        F.max((src == 0).cast("int")).cast("boolean").alias("in_base"),
        F.max((src == 1).cast("int")).cast("boolean").alias("in_records"),
        F.max_by("rating", F.when(src == 0, F.col(ORDER))).alias("old_rating"),
        F.max(F.when(src == 0, F.col(ORDER))).alias("old_seq"),
        F.max_by("rating", ORDER).alias("rating"),
        F.max(ORDER).alias(ORDER),
    )


def change_actions(base: DataFrame, records: DataFrame) -> DataFrame:
    """Per key, what applying the records did: inserted, updated, unchanged or untouched."""
    cmp = compare_with_base(base, records)
    action = (
        F.when(~F.col("in_base"), F.lit("inserted"))
        .when(~F.col("in_records"), F.lit("untouched"))
        .when(~F.col("rating").eqNullSafe(F.col("old_rating")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return cmp.withColumn("action", action)


def change_summary(base: DataFrame, records: DataFrame) -> DataFrame:
    """Number of keys per action."""
    return change_actions(base, records).groupBy("action").agg(F.count(F.lit(1)).alias("keys"))


def changed_keys(base: DataFrame, records: DataFrame) -> DataFrame:
    """Keys that are new or whose rating now differs from the base."""
    cmp = compare_with_base(base, records)
    changed = (~F.col("in_base")) | (~F.col("rating").eqNullSafe(F.col("old_rating")))
    return cmp.where(changed).select(*KEY, F.col("old_rating"), F.col("rating").alias("new_rating"))


def without(base: DataFrame, records: DataFrame, withdrawn: Column) -> DataFrame:
    """Per key, the row that wins once the ``withdrawn`` records are gone, beside the one that won with them.

    Columns: keys, ``rating`` and ``seq`` (null if no row is left), ``old_rating``, and
    ``lost``, whether the winner was withdrawn. One aggregation, no join.
    """
    rows = base.select(*KEY, "rating", ORDER, F.lit(True).alias("_stays")).unionByName(
        records.select(*KEY, "rating", ORDER, (~withdrawn).alias("_stays"))
    )
    left = F.when(F.col("_stays"), F.col(ORDER))
    winners = rows.groupBy(*KEY).agg(
        F.max_by("rating", left).alias("rating"),
        F.max(left).alias("_left"),
        F.max_by("rating", ORDER).alias("old_rating"),
        F.max(ORDER).alias("_last"),
    )
    lost = F.col("_left").isNull() | (F.col("_left") < F.col("_last"))
    return winners.select(*KEY, "rating", F.col("_left").alias(ORDER), "old_rating", lost.alias("lost"))
