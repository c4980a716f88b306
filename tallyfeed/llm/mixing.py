"""Mixes the sources of a corpus to target weights, by whole passes and one exact cut.

Every document gets a random-looking key from its id and text. A source's documents in the
order of these keys are a random order that any rerun repeats. The order is never
built as a whole: the keys are split into equal ranges, the words of each range are
summed, prefix sums over the ranges show in which one the source's budget ends, and
only that range is put in order to find the key where it does. Rows that share this
key follow each other by their stored row number. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm.frames import small, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Adds ``target`` to sources with their sizes (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the
    size of all by weight. None gets more than ``most`` times its size; what is
    above goes to the others by weight. Sorted by the level at which each source
    is full, those that fill up come first, so running sums give the final level.
    """
    everyone = Window.partitionBy()
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights)))
    table = sizes.withColumn("_w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    table = table.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    full_at = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    ahead = full_at.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_at.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(ahead), F.lit(0.0))
    table = table.withColumn("_level", left / F.sum("_w").over(onward))
    table = table.withColumn("_full", F.col("_cap") <= F.col("_w") * F.col("_level"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everyone)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_w") * level)
    return table.withColumn("target", target).select("source", "source_size", "target")


def _end(groups: DataFrame, *by: str) -> DataFrame:
    """Where in the order of the last column of ``by`` each source's ``rest`` ends, and the rest left there."""
    sums = groups.groupBy("source", "rest", *by).agg(F.sum("size").alias("size"))
    order = Window.partitionBy("source").orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("_before", F.sum("size").over(order) - F.col("size"))
    return sums.where("_before < rest and rest <= _before + size").select("source", *by, (F.col("rest") - F.col("_before")).alias("rest"))


def _mixed(docs: DataFrame, weights: Sequence[float], most: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with source, size, source_size, target and taken."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(
        docs.select(
            F.struct(*docs.columns).alias("doc"),
            "source",
            size.alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_key"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "mix",
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    # As many ranges as rows in a range, so that neither grows faster than the root of the input.
    bits = max(1, math.ceil(math.log2(max(2, rows.count())) / 2))
    range_of = F.shiftrightunsigned("_key", 64 - bits)
    ranges = rows.groupBy("source", range_of.alias("range")).agg(F.sum("size").alias("size"))
    ranges = stored(ranges, "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(budget, source_size)").cast("long"), F.lit(0))
    plan = source_targets(sizes, weights, most).withColumn("budget", budget).withColumn("passes", passes)
    plan = stored(plan.withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size")), "mix-plan")

    rest = plan.select("source", "rest")
    at = _end(ranges.join(rest, same(ranges, rest)).select(ranges["source"], "range", "size", "rest"), "range")
    # The high bits of a row number tell the partition that wrote the row.
    places = rows.select("source", "size", "_key", "_row", range_of.alias("range"), F.shiftright("_row", 33).alias("_file"))

    def within(at: DataFrame, *by: str) -> DataFrame:
        """The rows at the places ``at``, which ``by`` names."""
        at = at.select("rest", *(F.col(c).alias(f"_at_{c}") for c in ("source", *by)))
        on = F.col("source").eqNullSafe(F.col("_at_source"))
        for c in by:
            on = on & (F.col(c) == F.col(f"_at_{c}"))
        return places.join(at, on).select(*places.columns, "rest")

    at = _end(within(at, "range"), "_key")
    at = _end(within(at, "_key"), "_key", "_file")
    cut = _end(within(at, "_key", "_file"), "_key", "_row")
    cut = cut.select(F.col("source").alias("_at_source"), F.col("_key").alias("_cut"), F.col("_row").alias("_cut_row"), F.col("rest").alias("_part"))
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("_at_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "passes", "_cut", "_cut_row", "_part"
    )
    plan = small(stored(plan, "mix-cuts"))

    out = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    # Ranges follow the unsigned order of keys, and so must the order at the cut.
    flip = F.lit(-(2**63))
    tied = F.col("_key") == F.col("_cut")
    part = (
        F.when(F.col("_cut").isNull(), 0)
        .when(F.col("_key").bitwiseXOR(flip) < F.col("_cut").bitwiseXOR(flip), F.col("size"))
        .when(tied & (F.col("_row") < F.col("_cut_row")), F.col("size"))
        .when(tied & (F.col("_row") == F.col("_cut_row")), F.col("_part"))
        .otherwise(0)
    )
    taken = (F.col("passes") * F.col("size") + part).cast("long")
    return out.select("doc", "source", "size", "source_size", "target", taken.alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """Adds to ``docs`` (doc_id, text, source, ...) how much of each row the mix takes.

    New columns: size (words of the text, null: 0), source_size, target (words wanted
    of the source) and taken (words taken, repeats counted). A source whose target is
    above its size is taken whole as often as it fits, and then in part. The document
    at the cut is taken in part too, so a source's sum of ``taken`` is its target,
    rounded, and no other document is cut. Null ids are ids like any other. Which of
    several rows with the same id and text is cut depends on how ``docs`` is stored.
    Columns with the names of new ones, in whatever case, are replaced. No documents give no rows.
    """
    new = ("size", "source_size", "target", "taken")
    kept = (F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in new)
    return _mixed(docs, weights, most, seed).select(*kept, *new)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of ``docs`` as they are: a row per pass over each document.

    At most one document of each source is cut; its words are then joined by single
    spaces. Documents without words are in the mix as often as their source is taken whole.
    """
    mixed = _mixed(docs, weights, most, seed)
    passes = F.coalesce(F.floor(F.expr("try_divide(taken, size)")), F.floor(F.expr("try_divide(target, source_size)")), F.lit(0))
    rest = F.when(F.col("size") > 0, F.col("taken") - passes * F.col("size")).otherwise(0)
    counts = F.concat(F.array_repeat(F.col("size"), passes.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    rows = mixed.select("doc", "size", F.explode(counts).alias("words"))
    words = F.filter(F.split(F.col("doc.text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, 1, F.greatest(F.col("words"), F.lit(1)).cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("doc.text")).alias("text")
    return rows.select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
