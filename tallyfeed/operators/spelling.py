"""Pairs of names that differ by one or two letters, found without comparing all pairs.

Two names at most two edits apart share one of three parts: if the shorter one is
cut into three, two edits leave one part whole, moved by two places at most. Short
names, whose parts would say little, share what is left after up to two letters are
deleted from each. Both kinds of shared text are keys of an equality join, and only
names that meet there are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# Names up to this length are joined by deleted letters; longer ones by their parts.
SHORT = 6


def _key(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def _deletion_keys(name: Column, length: Column) -> Column:
    """Keys of the name without any two, one or none of its letters; ``length`` is 8 at most."""
    longest = SHORT + MOST_EDITS
    ways = [cut for n in range(MOST_EDITS + 1) for cut in combinations(range(longest), n)]

    def without(cut: tuple[int, ...]) -> Column:
        edges = [-1, *cut, longest]
        kept = [F.substring(name, a + 2, b - a - 1) for a, b in zip(edges, edges[1:]) if b - a > 1]
        return F.when(length > max(cut, default=-1), _key(F.lit(-1), F.concat(*kept)))

    return F.array_compact(F.array(*map(without, ways)))


def _part(length: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the k-th third of a name."""
    cut = lambda n: F.floor(length * n / 3).cast("int")
    return cut(k), cut(k + 1) - cut(k)


def _part_keys(name: Column, length: Column, shorter_by: int, moves: range) -> Column:
    """Keys of the places in a name where a third of a name ``shorter_by`` letters shorter may stand."""
    other, keys = length - shorter_by, []
    for k in range(3):
        start, size = _part(other, k)
        for move in moves:
            inside = (start + move >= 0) & (start + move + size <= length)
            keys.append(F.when(inside, _key(F.lit(k), other, F.substr(name, start + move + 1, size))))
    return F.array_compact(F.array(*keys))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs (name_a, name_b, edits) of different ``names`` (name) that are one or two edits apart.

    An edit inserts, deletes or replaces one character; name_a is the lower name.
    Names whose digits differ stand for different things, such as two parts of a
    series, and form no pair. Null names are left out, repeated ones count once.
    """
    name, length = F.col("name"), F.length("name")
    digits = F.regexp_replace("name", "[^0-9]", "").alias("digits")
    known = names.where(name.isNotNull()).select("name", digits).distinct()
    moves = range(-MOST_EDITS, MOST_EDITS + 1)
    short = F.when(length <= SHORT + MOST_EDITS, _deletion_keys(name, length)).otherwise(F.array().cast("array<bigint>"))
    long = lambda keys: F.when(length > SHORT, keys).otherwise(F.array().cast("array<bigint>"))
    own = known.select("name", "digits", F.explode(F.array_distinct(F.concat(short, long(_part_keys(name, length, 0, range(1)))))).alias("key"))
    around = F.concat(short, *(long(_part_keys(name, length, d, moves)) for d in range(MOST_EDITS + 1)))
    wide = known.select(F.col("name").alias("other"), "digits", F.explode(F.array_distinct(around)).alias("key"))
    able = (F.length("name") <= F.length("other")) & (F.length("other") - F.length("name") <= MOST_EDITS) & (F.col("name") != F.col("other"))
    met = own.join(wide, ["digits", "key"]).where(able)
    pairs = met.select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b")).distinct()
    return pairs.withColumn("edits", F.levenshtein("name_a", "name_b", MOST_EDITS)).where("edits > 0")
