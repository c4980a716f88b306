"""Pairs of programs that are rated alike, counted block against block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.config import stored
from tallyfeed.operators.ordered import positions
from tallyfeed.shipping import ship_with_tasks

ship_with_tasks(__name__)

ENTRY = ("season", "episode", "rating")
# Programs are dealt to at least so many blocks, so that small tables keep many tasks busy, too.
LEAST_BLOCKS = 8
# Most programs of a block. A task counts for all pairs of two blocks at once, in 64 MB.
BLOCK = 4096
COUNTED = "a long, b long, shared long, similarity double"


def _alike(counts: np.ndarray, sizes: tuple[np.ndarray, np.ndarray], least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Places and numbers of the pairs in ``counts`` that are ``least`` similar or more, some rows at a time."""
    for at in range(0, len(counts), 256):
        shared = counts[at : at + 256]
        a, b = np.nonzero(shared)
        shared = shared[a, b].astype("i8")
        similarity = shared / (sizes[0][at + a] + sizes[1][b] - shared)
        found = similarity >= least
        yield at + a[found], b[found], shared[found], similarity[found]


def _count_shared(blocks: int, most: int, least: float):
    """Counts shared entries for all pairs of two blocks of at most ``most`` programs and keeps the similar pairs.

    A row has the programs of both blocks with one entry, each as its size times
    ``most`` plus its place in the block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[int, tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            sides = []
            for name in ("these", "those"):
                column = batch.column(name)
                sides.append((column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy())).tolist()))
            (these, i), (those, j) = ((np.divmod(values, most), ends) for values, ends in sides)
            for row, cell in enumerate(batch.column("cell").to_pylist()):
                if cell not in cells:
                    cells[cell] = np.zeros((most, most), "i4"), (np.zeros(most, "i8"), np.zeros(most, "i8"))
                counts, sizes = cells[cell]
                a, b = slice(i[row], i[row + 1]), slice(j[row], j[row + 1])
                counts[these[1][a, None], those[1][b]] += 1
                sizes[0][these[1][a]], sizes[1][those[1][b]] = these[0][a], those[0][b]
        for cell, (counts, sizes) in cells.items():
            first, second = divmod(cell, blocks)
            if first == second:
                counts = np.triu(counts, 1)
            for a, b, shared, similarity in _alike(counts, sizes, least):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a * blocks + first, b * blocks + second, shared, similarity)], ["a", "b", "shared", "similarity"])

    return run


def similar_programs(table: DataFrame, least: float = 0.2) -> DataFrame:
    """Pairs of programs of the keyed ``table`` whose profiles are ``least`` similar or more.

    A profile is the set of a program's (season, episode, rating); similarity is the
    number of shared entries over that of all entries in either. Null ratings are left out.

    Programs are numbered and dealt to blocks. For each two blocks, one task gets the
    programs that have an entry, entry by entry, and counts for all pairs. So
    entries are shuffled, once for each block, but never pairs that are not similar.
    """
    entries = stored(table.where("rating IS NOT NULL").select("program", F.struct(*ENTRY).alias("entry")).distinct(), "profiles")
    sizes = entries.groupBy("program").agg(F.count(F.lit(1)).alias("size"))
    programs = stored(positions(sizes, ["program"], "id"), "programs")
    n = programs.count()
    blocks = max(LEAST_BLOCKS, -(-n // BLOCK))
    most = max(1, -(-n // blocks))
    member = F.col("size") * most + F.floor(F.col("id") / blocks)
    having = entries.join(programs, "program").groupBy("entry", (F.col("id") % blocks).alias("block")).agg(F.collect_list(member).alias("these"))
    having = stored(having, "entries")
    others = having.select("entry", F.col("block").alias("other"), F.col("these").alias("those"))
    # A cell stands for two blocks, or for one with itself.
    met = having.join(others, "entry").where("block < other OR block = other AND size(these) > 1")
    cells = met.select((F.col("block") * blocks + F.col("other")).alias("cell"), "these", "those")
    # Cells are numbered without gaps, and each has a partition of its own.
    first, second = F.floor(F.col("cell") / blocks), F.col("cell") % blocks
    number = (second * (second + 1) / 2 + first).cast("int")
    pairs = cells.repartitionById(blocks * (blocks + 1) // 2, number).mapInArrow(_count_shared(blocks, most, least), COUNTED)
    named = lambda side: programs.select(F.col("id").alias(side), F.col("program").alias(f"program_{side}"))
    # Programs are numbered in order of their names.
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared", "similarity")
    return ordered.join(named("a"), "a").join(named("b"), "b").select("program_a", "program_b", "shared", "similarity")
