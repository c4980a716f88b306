"""Per-program series of (episode, rating) points, ordered by episode then rating.

Season plays no part: a program's points from all seasons form one series,
and equal pairs are all kept. A window ordered over a program's rows would
put a whole program, however busy, into one task. Instead, rows are first
counted per distinct (program, episode, rating); positions, running totals
and moving averages are computed on that much smaller table, whose size per
program is bounded by the number of episode numbers times rating values, and
are then expanded back to one row per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = "program"


def _combos(table: DataFrame) -> DataFrame:
    """Distinct (program, episode, rating) with their count and start position."""
    counted = (
        table.where(F.col("rating").isNotNull())
        .groupBy(GROUP, "episode", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(GROUP).orderBy("episode", "rating")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("sum_before", F.coalesce(F.sum(F.col("n") * F.col("rating")).over(before), F.lit(0)))
        .withColumn("prev_rating", F.lag("rating", 1).over(w))
        .withColumn("prev_n", F.lag("n", 1).over(w))
        .withColumn("prev2_rating", F.lag("rating", 2).over(w))
    )


def _expand(combos: DataFrame) -> DataFrame:
    """One row per point with ``i``, its 0-based index within its combo.

    The combos are spread by episode first, so that a busy program's points
    do not all come from the task that ordered them.
    """
    return combos.repartition(GROUP, "episode").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).withColumn(
        "pos", (F.col("start") + F.col("i")).cast("int")
    )


def series_points(table: DataFrame) -> DataFrame:
    """program, pos (0-based), episode, rating for every key with a rating."""
    return _expand(_combos(table)).select(GROUP, "pos", "episode", "rating")


def running_totals(table: DataFrame) -> DataFrame:
    """Series points with the sum of ratings at positions 0..pos."""
    pts = _expand(_combos(table))
    total = F.col("sum_before") + (F.col("i") + 1) * F.col("rating")
    return pts.select(GROUP, "pos", "episode", "rating", total.cast("long").alias("running_total"))


def moving_average(table: DataFrame, width: int = 3) -> DataFrame:
    """Series points with the mean rating of positions max(0, pos-2)..pos."""
    if width != 3:
        raise ValueError("only the three-point average is supported")
    pts = _expand(_combos(table))
    r, i = F.col("rating"), F.col("i")
    # Ratings one and two positions back; they come from earlier combos
    # when the point is near the start of its own combo.
    back1 = F.when(i >= 1, r).otherwise(F.col("prev_rating"))
    back2 = (
        F.when(i >= 2, r)
        .when(i == 1, F.col("prev_rating"))
        .otherwise(F.when(F.col("prev_n") >= 2, F.col("prev_rating")).otherwise(F.col("prev2_rating")))
    )
    terms = [r.cast("double"), back1.cast("double"), back2.cast("double")]
    total = F.coalesce(terms[0], F.lit(0.0)) + F.coalesce(terms[1], F.lit(0.0)) + F.coalesce(terms[2], F.lit(0.0))
    count = F.least(F.col("pos") + 1, F.lit(3)).cast("double")
    return pts.select(GROUP, "pos", "episode", (total / count).alias("moving_avg"))


def program_series(table: DataFrame) -> DataFrame:
    """One row per program with an ordered array of (episode, rating) points.

    The array is assembled from the counted combos, so the shuffle carries at
    most one row per distinct pair; the array itself holds every point of the
    program, as the output requires.
    """
    counted = (
        table.where(F.col("rating").isNotNull())
        .groupBy(GROUP, "episode", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nested = counted.groupBy(GROUP).agg(
        F.sort_array(F.collect_list(F.struct("episode", "rating", "n"))).alias("_c")
    )
    points = F.flatten(
        F.transform(
            "_c",
            lambda c: F.array_repeat(F.struct(c["episode"].alias("episode"), c["rating"].alias("rating")), c["n"].cast("int")),
        )
    )
    return nested.select(GROUP, points.alias("points"))
