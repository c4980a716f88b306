"""Small helpers shared by the corpus operators: stored tables, Arrow columns, sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyfeed.config import new_work_dir


def keyed_schema(df: DataFrame, key: str, rest: str) -> StructType:
    """The column ``key`` as it is in ``df``, of whatever type, and the columns that ``rest`` declares."""
    return StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(rest)])


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    This cuts the lineage: later steps reread files that every executor sees,
    so a lost executor never causes the earlier steps to run again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """The stored table ``df``, to be broadcast in joins if it has at most ``rows`` rows.

    Joins with a larger one shuffle, and Spark splits their large partitions.
    """
    return F.broadcast(df) if df.count() <= rows else df


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """One table per run of equal ``keys`` (long columns) in batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]
        for a, b in zip(starts, starts[1:]):
            key = values[a].tobytes()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Batches sorted by ``keys`` (long columns), cut anew so that no run of equal keys is divided.

    Many short runs come in one table, so that they can be worked on together.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        cut = int(starts[-1]) if len(starts) else 0
        if held and (cut or (values[0] != last).any()):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(entries: DataFrame, key: str, item: str, rows: int) -> DataFrame:
    """Deals the entries of each key into pairs of blocks that can be compared apart.

    Keys with one entry are left out, as they hold no pair. A key with more than
    ``rows`` entries is split into blocks by a hash of ``item``, and every pair of
    blocks becomes a group (``key``, ``lo``, ``hi``) of about twice ``rows``
    entries at most. So no group grows with the data, and each pair of entries
    shares exactly one group: compare all pairs where ``lo = hi``, and only those
    of different ``block`` elsewhere.
    """
    sizes = entries.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / rows).cast("int")
    return (
        entries.join(sizes, key)
        .withColumn("block", F.pmod(F.xxhash64(item), blocks).cast("long"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
        .withColumn("lo", F.least("block", "_other"))
        .withColumn("hi", F.greatest("block", "_other"))
        .drop("_n", "_other")
    )


def together(blocks: DataFrame, key: str) -> DataFrame:
    """Blocks with the rows of each group in a row."""
    group = [key, "lo", "hi"]
    return blocks.repartition(*group).sortWithinPartitions(*group)


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that it reaches over the links left-right."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root
