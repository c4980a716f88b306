"""The last row before each of many positions: a join on order instead of equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ordered import ordered_scan

# Positions per stretch of rows; stretches that hold no wanted position shrink to one row.
STRETCH = 1024


def last_before(
    positions: DataFrame, rows: DataFrame, group_cols: Sequence[str], at: str, value: str, tie: str, stretch: int = STRETCH
) -> DataFrame:
    """Adds to ``positions`` the ``value`` of the group's last row whose ``at`` is lower, or null.

    ``positions`` has one row per group and ``at``, a whole number; of rows with equal
    ``at``, the one with the highest ``tie`` counts. Rows far from every position are
    reduced to one per stretch before they are sorted, on the side of the table scan, so
    that the sort grows with the positions rather than with the rows.
    """
    stretch_of = lambda place: F.floor(place / stretch).alias("_stretch")
    wanted = positions.select(*group_cols, stretch_of(F.col(at) - 1), F.lit(True).alias("_near")).distinct()
    near = rows.select(*group_cols, at, value, tie, stretch_of(F.col(at))).join(wanted, [*group_cols, "_stretch"], "left")
    place = F.when(F.col("_near"), F.col(at)).otherwise((F.col("_stretch") + 1) * stretch - 1)
    last = F.max(F.struct(at, tie, value)).alias("_last")
    reduced = near.groupBy(*group_cols, place.cast("long").alias("_place")).agg(last).withColumn("_kind", F.lit(1))
    nothing = F.lit(None).cast(reduced.schema["_last"].dataType)
    asked = positions.select(*group_cols, F.col(at).cast("long").alias("_place"), nothing.alias("_last"), F.lit(0).alias("_kind"))
    # A position comes before the row that stands at it.
    scanned = ordered_scan(reduced.unionByName(asked), ["_place", "_kind"], [("max", "_last", "_found")], group_cols)
    found = scanned.where("_kind = 0").select(*group_cols, F.col("_place").alias(at), F.col(f"_found.{value}").alias(value))
    return positions.join(found, [*group_cols, at], "left")


def whole_seconds(later: Column, earlier: Column) -> Column:
    """The seconds between two timestamps, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("long")
