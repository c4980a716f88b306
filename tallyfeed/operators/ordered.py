"""Running aggregates along a global order, computed in parallel.

Spark's ordered window functions put every row of a window partition into
one task, so a running count over a whole log, or over one very busy key,
would run on one core. The operators here first sort the rows into slices,
one per range partition, and store them. Windows then run within each slice,
and a table with one row per slice carries the end of each slice into the
next ones. Slices have a bounded number of rows, and so does what a task puts
in order, whatever the groups look like.

All scans are exclusive: a row does not see itself, only the rows of its group
that come strictly before it in the order or, for ``next``, after it.

- ``count``: number of earlier rows.
- ``sum``: sum of earlier values, nulls counting as 0.
- ``max``: largest earlier non-null value, null if none.
- ``last``: value of the immediately preceding row, null if none.
- ``next``: value of the immediately following row, null if none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.config import new_work_dir, stored

HOWS = ("count", "sum", "max", "last", "next")

# monotonically_increasing_id holds the partition above this many bits and the row in it below.
ROW_BITS = 33
# A scan cuts what a partition holds into slices of at most 2 to this power rows, and gives a task about two.
SLICE_BITS = 18


def even_partitions(rows: DataFrame) -> int:
    """Over how many partitions to deal stored ``rows``, so that what one of them holds does not grow with the table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() >> SLICE_BITS + 1)


def _slices(df: DataFrame, order_cols: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` stored in order, with ``_row`` (ascending) and ``_slice`` (the range partition).

    Range partitions come from a sample, so they are written once instead of
    being drawn anew, perhaps differently, by every later step. Unless their number
    is given, it follows from that of the rows, which are stored to be counted.
    """
    if not partitions:
        df = stored(df, "unsorted")
        partitions = even_partitions(df)
    rows = (
        df.repartitionByRange(partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    path = new_work_dir(df.sparkSession, "slices")
    rows.write.parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path).withColumn("_slice", F.shiftright("_row", ROW_BITS))


def _total(how: str, value: Column) -> Column:
    """The aggregate over all rows of a group in a slice."""
    if how == "count":
        return F.count(F.lit(1))
    if how == "sum":
        return F.sum(value)
    return F.max(value) if how == "max" else F.max_by(value, "_row")


def _joined(how: str, earlier: Column, later: Column) -> Column:
    """The aggregate over two adjacent stretches; nulls stand for no rows."""
    if how == "max":
        return F.greatest(earlier, later)
    return F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0))


def _carries(rows: DataFrame, group: Column, scans: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """One row per slice: its first group (``_head``) and that group's aggregates over all earlier slices.

    ``_on`` tells whether the first group began in an earlier slice. ``_after`` is the
    first group of the next slice, whose first values ``next`` scans take.
    """
    firsts = [F.min_by(value, "_row").alias(f"_f_{out}") for how, value, out in scans if how == "next"]
    # Aggregates of texts sort their rows, so they get only the two ends of each slice.
    limits = rows.groupBy("_slice").agg(F.min("_row").alias("_from"), F.max("_row").alias("_to"))
    ends = rows.join(F.broadcast(limits), "_slice").where("_row = _from OR _row = _to").groupBy("_slice").agg(
        F.min_by(group, "_row").alias("_head"), F.max_by(group, "_row").alias("_tail"), *firsts
    )
    in_tail = rows.join(F.broadcast(ends), "_slice").where(group.eqNullSafe(F.col("_tail")))
    before = [scan for scan in scans if scan[0] != "next"]
    totals = in_tail.groupBy("_slice").agg(
        F.count(F.lit(1)), *(_total(how, F.col(value) if value else F.lit(1)).alias(f"_t_{out}") for how, value, out in before)
    ).join(F.broadcast(ends), "_slice")
    # One row per slice from here on, so one task orders them all.
    order = Window.orderBy("_slice")
    linked = totals.withColumn("_on", F.col("_head").eqNullSafe(F.lag("_tail").over(order)))
    whole = F.col("_on") & F.col("_head").eqNullSafe(F.col("_tail"))
    linked = linked.withColumn("_stretch", F.sum(F.when(whole, 0).otherwise(1)).over(order))
    stretch = Window.partitionBy("_stretch").orderBy("_slice")
    for how, _, out in before:
        if how != "last":
            so_far = F.max(f"_t_{out}") if how == "max" else F.sum(f"_t_{out}")
            linked = linked.withColumn(f"_t_{out}", so_far.over(stretch))
    return linked.select(
        "_slice", "_head", "_on", F.lead("_head").over(order).alias("_after"),
        *(F.lag(f"_t_{out}").over(order).alias(f"_c_{out}") for _, _, out in before),
        *(F.lead(f"_f_{out}").over(order).alias(f"_c_{out}") for how, _, out in scans if how == "next"),
    )


def ordered_scan(
    df: DataFrame,
    order_cols: Sequence[str],
    scans: Sequence[tuple[str, str | None, str]],
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Adds one column per scan ``(how, value_col, out_col)``; see the module doc.

    Values keep their type. Rows with equal group and order values are scanned
    in an arbitrary order, so callers make the order unique within a group.
    The sorted rows are written below the session's work folder, which cuts the
    lineage; ``partitions`` sets over how many partitions (by default as many as
    ``even_partitions`` finds).
    """
    for how, _, _ in scans:
        if how not in HOWS:
            raise ValueError(f"unknown scan {how!r}")
    rows = _slices(df, [*group_cols, *order_cols], partitions).withColumn("_slice", F.shiftright("_row", SLICE_BITS))
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    in_order = Window.partitionBy("_slice", *group_cols).orderBy("_row")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    beside = {"last": F.lag, "next": F.lead}
    local = rows.repartition(even_partitions(rows), "_slice", *group_cols)
    local = local.select("*", *(f(F.lit(1)).over(in_order).isNull().alias(f"_no_{how}") for how, f in beside.items()))
    for how, value, out in scans:
        seen = beside[how](value).over(in_order) if how in beside else _total(how, F.col(value) if value else F.lit(1)).over(before)
        local = local.withColumn(out, seen)
    joined = local.join(F.broadcast(_carries(rows, group, scans)), "_slice")
    carried = F.col("_on") & group.eqNullSafe(F.col("_head"))

    def result(how: str, out: str) -> Column:
        here, earlier = F.col(out), F.col(f"_c_{out}")
        if how == "last":
            return F.when(carried & F.col("_no_last"), earlier).otherwise(here)
        if how == "next":
            return F.when(F.col("_no_next") & group.eqNullSafe(F.col("_after")), earlier).otherwise(here)
        return _joined(how, F.when(carried, earlier), here)

    return joined.select(*df.columns, *(result(how, out).alias(out) for how, _, out in scans))


def positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """0-based position of each row in the global order of ``order_cols``.

    Rows are already numbered within their slice, so one shuffle is enough.
    """
    rows = _slices(df, order_cols, partitions)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_slice").count().select("_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    in_slice = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.join(F.broadcast(starts), "_slice").select(*df.columns, (F.col("_start") + in_slice).alias(out_col))


def middle_value(df: DataFrame, col: str, partitions: int | None = None):
    """The number in ``col`` at 0-based position floor(n / 2) of its ``n`` rows in ascending order; None without rows.

    Estimated quantiles bracket the value, so that only about one row in a hundred is sorted.
    """
    n, bracket = df.agg(F.count(col), F.percentile_approx(col, [0.495, 0.505], 1000)).first()
    if not n:
        return None
    value = F.col(col)
    below, within = df.agg(F.count(F.when(value < bracket[0], 1)), F.count(F.when(value.between(*bracket), 1))).first()
    part = df.select(col).where(value.isNotNull())
    if below <= n // 2 < below + within:
        part = part.where(value.between(*bracket))
    else:
        below = 0
    return positions(part, [col], "_pos", partitions).where(F.col("_pos") == n // 2 - below).first()[0]
