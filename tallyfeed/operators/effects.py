"""How much of a rating is due to its program, and how much to its place in the season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.config import stored
from tallyfeed.operators.keyed import KEY


def _beyond_programs(cells: DataFrame, value: Column) -> DataFrame:
    """Per episode number, the sum of ``value`` that the levels of the programs leave unexplained (``_left``).

    A program's level is its sum of ``value`` over its number of ratings plus one.
    """
    valued = cells.withColumn("_value", value)
    levels = valued.groupBy("program").agg((F.sum("_value") / (F.sum("n") + 1)).alias("_level"))
    left = F.sum(F.col("_value") - F.col("n") * F.col("_level"))
    return valued.join(levels, "program").groupBy("episode").agg(left.alias("_left"))


def episode_effects(cells: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """The effect of each episode number, as (episode, effect), by the method of conjugate gradients.

    ``cells`` holds per program and episode number the count ``n`` of ratings and the
    ``points`` by which they exceed the mean. With the programs' levels expressed by the
    effects, one linear equation per episode number is left. A round writes one row
    for each, and only four sums reach the driver. It ends once what the equations are
    off by has shrunk to ``tolerance``, which takes some ten to thirty rounds.
    """
    weights = cells.groupBy("episode").agg((F.sum("n") + 1).cast("double").alias("w"))
    rest = F.col("_left").alias("rest")
    state = weights.join(_beyond_programs(cells, F.col("points")), "episode").select(
        "episode", "w", F.lit(0.0).alias("effect"), rest, (F.col("_left") / F.col("w")).alias("step")
    )
    state = stored(state, "effects")
    first = None
    while True:
        steps = cells.join(state.select("episode", "step"), "episode")
        moved = state.join(_beyond_programs(steps, F.col("n") * F.col("step")), "episode")
        state = stored(moved.select(*state.columns, (F.col("step") + F.col("_left")).alias("move")), "effects")
        off, along, across, square = state.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("w")),
            F.sum(F.col("step") * F.col("move")),
            F.sum(F.col("rest") * F.col("move") / F.col("w")),
            F.sum(F.col("move") * F.col("move") / F.col("w")),
        ).first()
        if not off:
            return state.select("episode", "effect")
        first = first or off
        length = off / along
        next_off = max(off - 2 * length * across + length * length * square, 0.0)
        effect = F.col("effect") + length * F.col("step")
        if next_off <= tolerance**2 * first:
            return state.select("episode", effect.alias("effect"))
        rest = F.col("rest") - length * F.col("move")
        step = rest / F.col("w") + next_off / off * F.col("step")
        state = state.select("episode", "w", effect.alias("effect"), rest.alias("rest"), step.alias("step"))


def program_and_episode_effects(table: DataFrame) -> DataFrame:
    """Each rating of the keyed ``table`` beside what its program and its episode number let expect.

    The mean of all ratings, plus a level per program, plus an effect per episode number
    that is the same in all programs and seasons, comes as close to the ratings as it can.
    Squared levels and effects count as errors too, which keeps those with few
    ratings near the mean. Returns the key, rating, program_level (mean and level) and
    expected (with the effect). Null ratings are left out.
    """
    rated = stored(table.where("rating IS NOT NULL").select(*KEY, "rating"), "rated")
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    points = F.sum(F.col("rating") - F.lit(mean)).alias("points")
    cells = stored(rated.groupBy("program", "episode").agg(F.count(F.lit(1)).alias("n"), points), "cells")
    effects = episode_effects(cells)
    over = F.sum(F.col("points") - F.col("n") * F.col("effect")) / (F.sum("n") + 1)
    levels = cells.join(effects, "episode").groupBy("program").agg((mean + over).alias("program_level"))
    expected = (F.col("program_level") + F.col("effect")).alias("expected")
    return rated.join(levels, "program").join(effects, "episode").select(*KEY, "rating", "program_level", expected)
