"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by pseudo-random rotations (random signs, then a fast
Hadamard transform, three times over) and hashed to its largest coordinate and
that one's sign, so close vectors tend to agree. Several such hashes make a
bucket, and several tables of buckets make a miss unlikely. Besides its own
bucket, a vector also enters those where one hash takes its second choice.
Vectors that share a bucket are first compared by a short code, which never
tells close ones apart, and exactly only if that leaves them as possible links.

The more vectors there are, the more hashes make a bucket, so that vectors which
have nothing in common seldom meet, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfeed.llm.components import connected_components
from tallyfeed.llm.frames import in_blocks, roots, runs, stored, together, whole_runs

# Tables of buckets by the number of hashes that make a bucket. With these, 99.9 of 100 pairs
# are found at a cosine of 0.95 and 64 numbers a vector, and more above it.
TABLES = {3: 10, 4: 10, 5: 16}
BLOCK_ROWS = 700
# Buckets up to this size are screened together, larger ones by a matrix product each.
SMALL_BUCKET = 48


def hashes_for(rows: int, width: int) -> int:
    """How many hashes make a bucket, so that there are at least 256 buckets for each of ``rows``, if TABLES goes that far."""
    sides = 2 * _padded(width)
    return next((h for h in sorted(TABLES) if sides**h >= 256 * rows), max(TABLES))


def _padded(width: int) -> int:
    """The power of two that vectors of ``width`` numbers are filled up to."""
    return 1 << max(1, (width - 1).bit_length())


def _hadamard(size: int) -> np.ndarray:
    return np.ones((1, 1)) if size == 1 else np.kron([[1.0, 1.0], [1.0, -1.0]], _hadamard(size // 2))


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows turned by signs and Hadamard transforms; their length is a power of two."""
    rng = np.random.default_rng(seed)
    n, d = x.shape
    for _ in range(3):
        x = x * (rng.choice([-1.0, 1.0], d) / np.sqrt(d))
        left = d
        while left > 1:
            # Up to three levels of the fast transform at once; places come round to where they were.
            size = min(left, 8)
            x = (x.reshape(-1, size) @ _hadamard(size)).reshape(n, d // size, size).transpose(0, 2, 1).reshape(n, d)
            left //= size
    return x


def _filled(vectors: np.ndarray) -> np.ndarray:
    x = np.zeros((len(vectors), _padded(vectors.shape[1])))
    x[:, : vectors.shape[1]] = vectors
    return x


def buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of shape (vectors, tables, 1 + hashes): the own bucket, then the second choices."""
    n, width = vectors.shape
    x = _filled(vectors)
    d = x.shape[1]
    out = np.zeros((n, tables, hashes + 1), "i8")
    rows = np.arange(n)
    for t in range(tables):
        first, second = np.zeros((hashes, n), "i8"), np.zeros((hashes, n), "i8")
        for h in range(hashes):
            y = _rotated(x, 1000 * t + h)
            size = np.abs(y)
            for choice in (first, second):
                at = size.argmax(axis=1)
                choice[h] = 2 * at + (y[rows, at] < 0)
                size[rows, at] = -1
        for probe in range(hashes + 1):
            code = np.full(n, width * tables + t, "i8")
            for h in range(hashes):
                code = code * (2 * d) + (second if probe == h + 1 else first)[h]
            out[:, t, probe] = code
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def short_codes(vectors: np.ndarray) -> np.ndarray:
    """A quarter of the numbers of each turned unit vector, in one byte each."""
    y = _rotated(_filled(vectors), 0)
    d = y.shape[1]
    return np.clip(np.rint(y[:, : max(1, d // 4)] * _fineness(d)), -127, 127).astype("i1")


def _fineness(d: int) -> float:
    return 127 * np.sqrt(d) / 4


def may_link(codes: np.ndarray, starts: np.ndarray, least: float) -> np.ndarray:
    """Which rows may have a cosine of ``least`` or more with another row of their run; runs begin at ``starts``.

    Vectors are at least as far apart as their codes are, but for rounding. So no link is missed.
    """
    k = codes.shape[1]
    most = (_fineness(max(2, 4 * k)) * np.sqrt(max(0.0, 2 - 2 * least)) + np.sqrt(k)) ** 2 + 1
    x = codes.astype("f4")
    sizes = np.diff(np.append(starts, len(x)))
    possible = np.zeros(len(x), bool)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        part = x[start : start + size]
        length = (part * part).sum(axis=1)
        near = length[:, None] + length - 2 * (part @ part.T) <= most
        possible[start : start + size] = near.sum(axis=1) > 1
    # In small runs, each row is paired with the next one, then with the one after it, and so on.
    ends = np.repeat(np.where(sizes > SMALL_BUCKET, 0, starts + sizes), sizes)
    rows = np.arange(len(x))
    for step in range(1, SMALL_BUCKET):
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        apart = x[rows] - x[rows + step]
        near = rows[(apart * apart).sum(axis=1) <= most]
        possible[near] = possible[near + step] = True
    return possible


def met_before(keys: np.ndarray, bucket: int) -> np.ndarray:
    """Which pairs of rows share one of their ``keys`` that is smaller than ``bucket``, as a square table."""
    row, column = np.nonzero(keys < bucket)
    _, at, shared = np.unique(keys[row, column], return_inverse=True, return_counts=True)
    row, at = row[shared[at] > 1], at[shared[at] > 1]
    order = np.argsort(at, kind="stable")
    row, at = row[order], np.cumsum(np.diff(at[order], prepend=at[order][:1]) > 0)
    met = np.zeros((len(keys), len(keys)), bool)
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, 1024):
        some = slice(*np.searchsorted(at, [first, first + 1024]))
        has = np.zeros((len(keys), min(1024, int(at[-1]) + 1 - first)), "f4")
        has[row[some], at[some] - first] = 1
        met |= has @ has.T > 0
    return met


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``least``.

    Returns per row vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable, its own included) and kept (vec_id = component_id).
    Vectors that are null, empty, zero or not finite link with nothing, nor do
    vectors of different lengths. Equal vectors are compared as one. Every link
    returned is verified in double precision. Other columns are left out.
    """
    kept_as = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    number = F.col("embedding").cast(f"array<{kept_as}>")
    sound = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(number, lambda v: v != 0)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), number).alias("vector"))
    same = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    count = vectors.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == width)))
                x, hashes = _unit(_matrix(part.column("vector"))), hashes_for(count, int(width))
                keys = buckets(x, TABLES[hashes], hashes).reshape(len(part), -1)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype="i4") * keys.shape[1], keys.ravel())
                codes = pa.array([c.tobytes() for c in short_codes(x)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, codes], [*part.schema.names, "buckets", "code"])

    schema = StructType([*same.schema, *StructType.fromDDL("buckets array<long>, code binary")])
    classes = stored(same.mapInArrow(place, schema).withColumn("node", F.monotonically_increasing_id()), "vectors")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, group):
            lengths = pc.binary_length(table.column("code")).to_numpy()
            for length in np.unique(lengths):
                part = table.filter(pa.array(lengths == length)).combine_chunks()
                codes = np.frombuffer(b"".join(part.column("code").to_pylist()), "i1").reshape(-1, length)
                values = np.stack([part.column(c).to_numpy() for c in group], axis=1)
                starts = np.append(0, np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)
                found = part.drop_columns("code").filter(pa.array(may_link(codes, starts, least)))
                yield from found.to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, group):
            node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
            x = _unit(_matrix(table.column("vector")))
            near = np.triu(x @ x.T >= least, 1)
            if table.column("lo")[0] != table.column("hi")[0]:
                near &= block[:, None] != block[None, :]
            if not near.any():
                continue
            # Pairs that meet in several buckets count in the smallest one only.
            keys = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            i, j = np.nonzero(near & ~met_before(keys, table.column("bucket")[0].as_py()))
            if not len(i):
                continue
            links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            root, at = roots(len(node), i, j), np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[at]), pa.array(node[root[at]]), pa.array(links[at].astype("i8"))], ["a", "b", "links"]
            )

    group = ["bucket", "lo", "hi"]
    entries = classes.select("node", "code", F.explode(F.array_distinct("buckets")).alias("bucket"))
    dealt = in_blocks(entries, "bucket", "node", BLOCK_ROWS).select(*group, "block", "node", "code")
    possible = together(dealt, "bucket").mapInArrow(screen, "bucket long, lo long, hi long, block long, node long")
    possible = stored(possible, "possible-links").join(classes.select("node", "vector", "copies", "buckets"), "node")
    found = stored(together(possible, "bucket").mapInArrow(compare, "a long, b long, links long"), "vector-links")

    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = classes.join(groups, "node", "left").join(links, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(names, "component").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    out = rows.join(known, "vector", "left")
    component = F.coalesce("component_id", "vec_id").cast(id_type)
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small numbers stay in range.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
