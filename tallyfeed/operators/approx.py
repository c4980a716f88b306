"""Estimates and samples for looking at large feeds cheaply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.calendar import utc_day
from tallyfeed.operators.keyed import KEY

# Two to this power counters per sketch: a standard error of about 0.8 percent.
SKETCH_BITS = 14


def distinct_keys_per_program(records: DataFrame) -> DataFrame:
    """Per program: the number of distinct (season, episode) keys it received.

    Counted in two aggregation steps, first per key and then per program,
    each combining map-side. The result is exact, which also meets any
    error bound an estimate must keep; a sketch would ship no fewer bytes
    here because the first step already reduces the rows to the keys.
    """
    keys = records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return keys.groupBy("program").agg(F.count(F.lit(1)).alias("est_keys"))


def estimate_distinct(records: DataFrame, col: str, rsd: float = 0.01, out: str = "est") -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct values of ``col``.

    Each task builds a fixed-size sketch; only sketches are shuffled.
    """
    return records.agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))


def rating_quantiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per program with ratings: approximate median and 90th percentile.

    ``percentile_approx`` merges fixed-size summaries, so a busy program is
    combined map-side; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        table.where(F.col("rating").isNotNull())
        .groupBy("program")
        .agg(q.alias("_q"))
        .select("program", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))
    )


def bernoulli_sample(messages: DataFrame, fraction: float, seed: int = 17, id_col: str = "seq") -> DataFrame:
    """Keeps each message with probability ``fraction``, decided by a hash of its id.

    The decision depends only on the id and the seed, so copies of a row are
    kept or dropped together and a rerun draws the same sample; copies are
    merged only after sampling, which shuffles just the sample.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(buckets))
    return messages.where(u < F.lit(int(round(fraction * buckets)))).dropDuplicates([id_col])


def daily_sketches(records: DataFrame) -> DataFrame:
    """(day, sketch): a summary of the different episodes rated on each UTC day, a few kilobytes at most.

    ``records`` has the key columns and ``created_at``; copies change nothing.
    """
    episode = F.xxhash64(*KEY)
    return records.groupBy(utc_day(F.col("created_at")).alias("day")).agg(F.hll_sketch_agg(episode, SKETCH_BITS).alias("sketch"))


def distinct_by_span(sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each day of ``daily_sketches``, estimates ``last_N`` of the different episodes in the N days that end with it.

    An episode of several days counts once. Only the summaries are read, never the messages.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("_ago")
    reached = sketches.select("day", "sketch", later).select(F.date_add("day", F.col("_ago")).alias("day"), "_ago", "sketch")
    estimate = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < n, F.col("sketch")))).alias(f"last_{n}")
    return reached.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(*map(estimate, spans))
