"""Near-duplicate documents by SimHash, searched with distances to reference fingerprints.

Two fingerprints that differ in at most d bits have nearly the same distance, d
apart at most, to any third one. So the distances of every fingerprint to a set
of reference fingerprints are computed once. The first references deal the
fingerprints into cells: nearer or farther than half the bits. A fingerprint
that lies within d of the border, on the near side, goes to both cells, so every
pair to be linked meets in some cell. Within a cell, pairs whose distances to
any reference are more than d apart are discarded, and what survives is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm.components import connected_components
from tallyfeed.llm.frames import in_blocks, keyed_schema, roots, runs, stored, together, utf8

BITS = 64
REFERENCES = np.random.default_rng(11).integers(0, 2**64, 48, "u8")
#: References whose distances are compared for each pair before the rest are.
COARSE = 6
#: Fingerprints that a cell should hold before copies near its borders, and those compared at once.
CELL_ROWS = 512
BLOCK_ROWS = 1500


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is 1 if more than half of their hashes have it."""
    import xxhash

    found = text.lower().split()
    if not found:
        return 0
    # Shingles are slices of the joined words, so none is built.
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n], ends[min(words, len(found)) - 1 :])], ">u8")
    total = np.zeros(BITS, "i8")
    for at in range(0, n, 65536):
        total += np.unpackbits(hashes[at : at + 65536].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Rows (doc_id, print: the fingerprint as a signed long) for ``docs`` (doc_id, text); null text: empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in utf8(batch.column("text"))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, keyed_schema(docs, "doc_id", "print long"))


def _distances(prints: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints[:, None] ^ references[None, :]).astype("i1")


def _cells(prints: np.ndarray, borders: int, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's place in ``prints`` and its cells."""
    item, cell = np.arange(len(prints)), np.zeros(len(prints), "i8")
    for k, distance in enumerate(_distances(prints, REFERENCES[:borders]).T):
        d = distance[item]
        far = (d >= BITS // 2).astype("i8")
        both = (d < BITS // 2) & (d >= BITS // 2 - apart)
        item = np.concatenate([item, item[both]])
        cell = np.concatenate([cell | far << k, cell[both] | 1 << k])
    return item, cell


def near_pairs(prints: np.ndarray, apart: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of fingerprints that differ in at most ``apart`` bits; with ``side``: of different sides only."""
    table = _distances(prints, REFERENCES)
    found = []
    for at in range(0, len(prints), 256):
        rows = table[at : at + 256]
        near = np.abs(rows[:, None, 0] - table[None, at:, 0]) <= apart
        for k in range(1, COARSE):
            near &= np.abs(rows[:, None, k] - table[None, at:, k]) <= apart
        i, j = np.nonzero(near)
        i, j = i + at, j + at
        keep = i < j if side is None else (i < j) & (side[i] != side[j])
        i, j = i[keep], j[keep]
        for part in range(0, len(i), 1 << 17):
            a, b = i[part : part + (1 << 17)], j[part : part + (1 << 17)]
            close = np.abs(table[a, COARSE:] - table[b, COARSE:]).max(axis=1, initial=0) <= apart
            a, b = a[close], b[close]
            same = np.bitwise_count(prints[a] ^ prints[b]) <= apart
            found.append((a[same], b[same]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_prints(prints: DataFrame, count: int, apart: int) -> DataFrame:
    """Links (a, b) that join the distinct ``prints`` (print: long) within ``apart`` bits of one another.

    Not every pair is returned, but enough to reach all that are linked. ``count``
    is the number of prints; more of them are dealt into more cells.
    """
    borders = min(32, max(0, math.ceil(math.log2(max(1, count) / CELL_ROWS))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            for at in range(0, len(own), 2000):
                item, cell = _cells(own[at : at + 2000].view("u8"), borders, apart)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(own[at : at + 2000][item])], ["cell", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["cell", "lo", "hi"]):
            own = table.column("print").to_numpy()
            mixed = table.column("lo")[0] != table.column("hi")[0]
            i, j = near_pairs(own.view("u8"), apart, table.column("block").to_numpy() if mixed else None)
            if len(i):
                root = roots(len(own), i, j)
                moved = np.flatnonzero(root != np.arange(len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    dealt = prints.select("print").mapInArrow(deal, "cell long, print long")
    blocks = together(in_blocks(dealt, "cell", "print", BLOCK_ROWS), "cell").select("cell", "lo", "hi", "block", "print")
    return blocks.mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, apart: int = 2) -> DataFrame:
    """Groups ``docs`` (doc_id, text) whose fingerprints are linked by steps of at most ``apart`` bits.

    Returns per row doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable, its own included. Null and empty texts have the
    fingerprint zero, which is linked like any other. Repeated rows are grouped
    together; a null doc_id never names a group unless it has no other. Other
    columns are left out.
    """
    rows = stored(fingerprints(docs, words), "prints")
    classes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "print-classes")
    groups = connected_components(linked_prints(classes, classes.count(), apart))
    grouped = classes.join(groups, F.col("print") == F.col("node"), "left")
    grouped = grouped.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
