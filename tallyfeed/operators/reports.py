"""Reports over a keyed table (program, season, episode, rating, seq).

Every report aggregates the current table, so a corrected rating counts
once, at its latest value. Null ratings are left out of sums, means and
series but still make a key of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.functions.shares import percent, share_label
from tallyfeed.operators.ordered import ordered_scan
from tallyfeed.operators.series import program_series


def program_totals(table: DataFrame) -> DataFrame:
    """program, total = sum of non-null ratings (null if none); unordered."""
    return table.groupBy("program").agg(F.sum("rating").cast("long").alias("total"))


def sorted_program_totals(table: DataFrame) -> DataFrame:
    """Program totals in ascending program order (code point order)."""
    return program_totals(table).orderBy("program")


def grand_total(table: DataFrame) -> DataFrame:
    """One row: the sum of all non-null ratings, 0 for none."""
    return table.agg(F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("grand_total"))


def with_grand_total(totals: DataFrame) -> DataFrame:
    """Attaches the sum of ``total`` to every row.

    The grand total is a one-row aggregate, so broadcasting it is always
    small and the per-program rows are not shuffled again.
    """
    grand = totals.agg(F.sum("total").alias("_grand"))
    return totals.crossJoin(F.broadcast(grand))


def program_shares(table: DataFrame) -> DataFrame:
    """program, total, pct = total * 100 / grand total (null when it cannot be formed)."""
    return with_grand_total(program_totals(table)).select(
        "program", "total", percent(F.col("total"), F.col("_grand")).alias("pct")
    )


def labelled_shares(table: DataFrame) -> DataFrame:
    """program, total, pct and label such as ``Name(45%)``."""
    shares = program_shares(table)
    return shares.withColumn("label", share_label(F.col("program"), F.col("pct")))


def episode_ratings(table: DataFrame) -> DataFrame:
    """(program, episode, rating) of every key; season dropped, duplicates kept."""
    return table.select("program", "episode", "rating")


def sorted_episode_ratings(table: DataFrame) -> DataFrame:
    """Episode ratings sorted by program, episode, rating, nulls first."""
    return episode_ratings(table).orderBy(
        F.col("program").asc_nulls_first(), F.col("episode").asc_nulls_first(), F.col("rating").asc_nulls_first()
    )


def season_totals(table: DataFrame) -> DataFrame:
    """Per (program, season): total, rated keys and all keys."""
    return table.groupBy("program", "season").agg(
        F.sum("rating").cast("long").alias("total"),
        F.count("rating").alias("rated"),
        F.count(F.lit(1)).alias("episodes"),
    )


def average_rating(table: DataFrame) -> DataFrame:
    """Per program: mean of non-null ratings and how many there are."""
    return table.groupBy("program").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rated")
    )


def rating_histogram(table: DataFrame) -> DataFrame:
    """Keys per (program, rating), null rating as its own group."""
    return table.groupBy("program", "rating").agg(F.count(F.lit(1)).alias("episodes"))


def top_programs(table: DataFrame, n: int = 10) -> DataFrame:
    """The n programs with the highest totals, ties by program; rank 1..n."""
    top = (
        program_totals(table)
        .where(F.col("total").isNotNull())
        .orderBy(F.col("total").desc(), F.col("program").asc())
        .limit(n)
    )
    # At most n rows reach this window.
    w = Window.orderBy(F.col("total").desc(), F.col("program").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "program", "total")


def top_episodes(table: DataFrame, n: int = 3) -> DataFrame:
    """Each program's n best-rated keys, ties by lower season then lower episode.

    The first pass keeps the best n of every (program, season); only those
    survivors are ranked per program, so a program with many seasons never
    sends all its keys to one task.
    """
    order = [F.col("rating").desc(), F.col("season").asc(), F.col("episode").asc()]
    rated = table.where(F.col("rating").isNotNull())
    per_season = rated.withColumn(
        "_r", F.row_number().over(Window.partitionBy("program", "season").orderBy(*order))
    ).where(F.col("_r") <= n)
    ranked = per_season.withColumn("rank", F.row_number().over(Window.partitionBy("program").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "program", F.col("rank").cast("int").alias("rank"), "season", "episode", "rating"
    )


def season_over_season(table: DataFrame) -> DataFrame:
    """Per (program, season) with ratings: mean, previous season's mean and the change."""
    seasons = (
        table.where(F.col("rating").isNotNull())
        .groupBy("program", "season")
        .agg(F.avg("rating").alias("avg_rating"))
    )
    # One row per season reaches this window, not one per episode.
    w = Window.partitionBy("program").orderBy("season")
    prev = F.lag("avg_rating", 1).over(w)
    return seasons.select(
        "program", "season", "avg_rating", prev.alias("prev_avg")
    ).withColumn("change", F.col("avg_rating") - F.col("prev_avg"))


def coverage_gaps(table: DataFrame) -> DataFrame:
    """Seasons whose episode numbers (from 1) leave holes below the highest one."""
    per_season = (
        table.where(F.col("episode") >= 1)
        .groupBy("program", "season")
        .agg(F.max("episode").alias("max_episode"), F.count_distinct("episode").alias("present"))
    )
    return per_season.withColumn("missing", F.col("max_episode").cast("long") - F.col("present")).where(
        F.col("missing") > 0
    )


def out_of_range(table: DataFrame, low: int = 1, high: int = 10) -> DataFrame:
    """Rows whose rating is set and lies outside [low, high]."""
    r = F.col("rating")
    return table.where(r.isNotNull() & ((r < low) | (r > high))).select(
        "program", "season", "episode", "rating", "seq"
    )


def null_ratings(table: DataFrame) -> DataFrame:
    """Keys whose current rating is null."""
    return table.where(F.col("rating").isNull()).select("program", "season", "episode", "seq")


def share_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per program of either table: share before, share after and the difference."""
    b = program_shares(before).select("program", F.col("pct").alias("pct_before"))
    a = program_shares(after).select("program", F.col("pct").alias("pct_after"))
    return (
        b.join(a, "program", "full_outer")
        .select("program", "pct_before", "pct_after")
        .withColumn("delta", F.col("pct_after") - F.col("pct_before"))
    )


def ranked_shares(table: DataFrame) -> DataFrame:
    """program, pct and rank = 1 + number of programs with a higher share; null pct, null rank.

    Programs are counted per share first, and the counts are summed in order of
    share, so that no task ranks all programs.
    """
    shares = program_shares(table)
    per_share = shares.where(F.col("pct").isNotNull()).groupBy("pct").agg(F.count(F.lit(1)).alias("_n"))
    ranks = ordered_scan(per_share.withColumn("_down", -F.col("pct")), ["_down"], [("sum", "_n", "_above")])
    return shares.join(ranks.select("pct", "_above"), "pct", "left").select(
        "program", "pct", (F.col("_above") + 1).cast("int").alias("rank")
    )


def share_rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Programs whose rank by share differs between two keyed tables, with both shares and ranks."""
    b = ranked_shares(before).select("program", F.col("pct").alias("pct_before"), F.col("rank").alias("rank_before"))
    a = ranked_shares(after).select("program", F.col("pct").alias("pct_after"), F.col("rank").alias("rank_after"))
    return (
        b.join(a, "program", "full_outer")
        .where(~F.col("rank_before").eqNullSafe(F.col("rank_after")))
        .select("program", "pct_before", "pct_after", "rank_before", "rank_after")
    )


def program_summary(table: DataFrame) -> DataFrame:
    """program, its points in order of episode and rating, its total and its share label."""
    shares = labelled_shares(table).select("program", "total", "label")
    return shares.join(program_series(table), "program", "left").select("program", "points", "total", "label")
