"""How a program's ratings develop: totals over time, recent form and lasting shifts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.config import stored
from tallyfeed.functions.calendar import MICROS_PER_DAY, utc_day
from tallyfeed.operators.keyed import KEY
from tallyfeed.operators.ordered import even_partitions, ordered_scan
from tallyfeed.shipping import ship_with_tasks

ship_with_tasks(__name__)


def totals_over_time(rows: DataFrame) -> DataFrame:
    """Each program's total after every change: program, seq, total and until_seq, the seq of its next change.

    ``rows`` (program, season, episode, rating, seq) are applied in order of ``seq``;
    a key's rating replaces the one before it, and null counts as 0. Copies of a row
    follow it and change nothing. To look up the total at some moment, take the row
    with ``seq <= moment`` and ``until_seq`` above it or null.
    """
    rows = stored(rows.select(*KEY, "rating", "seq"), "ratings")
    partitions = even_partitions(rows)
    replaced = ordered_scan(rows, ["seq"], [("last", "rating", "_before")], KEY, partitions)
    points = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0))
    changed = replaced.select("program", "seq", (points("rating") - points("_before")).alias("_change")).where("_change <> 0")
    # Nearly every row has a seq of its own, so rows are dealt out before they are added up.
    changes = changed.repartition(partitions, "program", "seq").groupBy("program", "seq").agg(F.sum("_change").alias("_change")).where("_change <> 0")
    scanned = ordered_scan(changes, ["seq"], [("sum", "_change", "_earlier"), ("next", "seq", "until_seq")], ["program"], partitions)
    return scanned.select("program", "seq", (F.coalesce("_earlier", F.lit(0)) + F.col("_change")).alias("total"), "until_seq")


def recent_form(records: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Per program and UTC day with messages: the average rating, in which older messages count less.

    ``records`` (program, rating, created_at) has one row per message. A message's
    weight halves every ``half_life_days`` from its creation to the end of the day.

    Messages are added up by day first, so what is folded for a program is no longer
    than the calendar. The fold carries two sums from one day to the next and
    shrinks them by the days between.
    """
    micros = F.unix_micros("created_at")
    age = (MICROS_PER_DAY - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    daily = (
        records.select("program", "rating", utc_day(F.col("created_at")).alias("day"), F.pow(F.lit(0.5), age / half_life_days).alias("_w"))
        .groupBy("program", "day")
        .agg(F.sum(F.col("rating") * F.col("_w")).alias("points"), F.sum("_w").alias("weight"))
    )
    days = daily.groupBy("program").agg(F.array_sort(F.collect_list(F.struct("day", "points", "weight"))).alias("days"))
    start = F.struct(
        F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("points"), F.lit(0.0).alias("weight"),
        F.array().cast("array<struct<day:date,form:double>>").alias("forms"),
    )

    def carry(sums, day):
        left = F.coalesce(F.pow(F.lit(0.5), F.date_diff(day["day"], sums["day"]) / half_life_days), F.lit(0.0))
        points, weight = sums["points"] * left + day["points"], sums["weight"] * left + day["weight"]
        form = F.struct(day["day"].alias("day"), (points / weight).alias("form"))
        return F.struct(day["day"].alias("day"), points.alias("points"), weight.alias("weight"), F.array_append(sums["forms"], form).alias("forms"))

    return days.select("program", F.inline(F.aggregate("days", start, carry, lambda sums: sums["forms"])))


def best_cut(cuts: list, n: int, total: int, squares: int) -> tuple[int, int, float, float, float]:
    """The cut of a series that explains most, in exact arithmetic; the earliest of equal ones.

    ``cuts`` holds count and sum before the cut, season and episode behind it; ``n``,
    ``total`` and ``squares`` are the count, sum and sum of squares of all ratings.
    """
    n, total, squares = int(n), int(total), int(squares)

    def gain(cut) -> Fraction:
        before, points = int(cut["before"]), int(cut["points"])
        return Fraction((n * points - before * total) ** 2, before * (n - before))

    cut = max(cuts, key=lambda c: (gain(c), -int(c["before"])))
    before, points = int(cut["before"]), int(cut["points"])
    explained = gain(cut) / (n * squares - total * total)
    return cut["season"], cut["episode"], points / before, (total - points) / (n - before), float(explained)


def level_shifts(table: DataFrame) -> DataFrame:
    """Per program, the episode from which its ratings lie on another level than before.

    The ratings of the keyed ``table``, by season and episode, are cut in two so that
    they differ least from the mean of their part. Returns program, season and episode
    of the first rating behind the cut, mean_before, mean_after and explained, the
    share of all variation that lies between the parts. Null ratings are left out, and
    so are programs whose ratings are all equal.

    Sums up to each cut come from a parallel scan, so no task holds a whole program.
    Rounding cannot decide between cuts: those within a hair of the best are
    compared again as fractions.
    """
    rated = table.where("rating IS NOT NULL").select("program", "season", "episode", F.col("rating").cast("decimal(11,0)").alias("_r"))
    scanned = ordered_scan(rated, ["season", "episode"], [("count", None, "before"), ("sum", "_r", "points")], ["program"])
    sums = rated.groupBy("program").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_r").alias("_total"), F.sum(F.col("_r") * F.col("_r")).alias("_squares"),
        F.min("_r").alias("_least"), F.max("_r").alias("_most"),
    ).where("_least < _most")
    apart = (F.col("_n") * F.col("points") - F.col("before") * F.col("_total")).cast("double")
    gain = apart * apart / F.col("before") / (F.col("_n") - F.col("before"))
    cuts = scanned.join(sums, "program").where("before > 0").withColumn("_gain", gain)
    best = cuts.groupBy("program").agg(F.max("_gain").alias("_best"))
    close = cuts.join(best, "program").where("_gain >= _best * (1 - 1e-9D)")
    chosen = close.groupBy("program", "_n", "_total", "_squares").agg(F.collect_list(F.struct("before", "points", "season", "episode")).alias("_cuts"))
    ddl = "season int, episode int, mean_before double, mean_after double, explained double"
    exact = F.udf(lambda cuts, n, total, squares: best_cut(cuts, n, total, squares), ddl)
    return chosen.select("program", exact("_cuts", "_n", "_total", "_squares").alias("_cut")).select("program", "_cut.*")
