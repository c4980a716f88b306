"""Finds equal texts by splitting documents on their successive bytes.

The first digit is a text's length and its first bytes. Documents that share
it with no other are done; the others are split again by their next bytes, in
strides that grow, until a document is alone or its text has ended. Texts in a
group that has ended are equal byte for byte, so no digest decides anything.
The number of passes grows with the logarithm of the longest text, and each
pass reads only what is still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm.frames import keyed_schema, stored, utf8

FIRST_STRIDE = 64
GROWTH = 16


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups the rows of ``docs`` (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns per row doc_id, keep_id (the largest doc_id of the group), group_size,
    kept (this row stays) and text_sha256 of the lower-cased text. A null text
    counts as empty, and empty texts are equal. Of rows that repeat the largest
    doc_id of a group, one stays. A null doc_id is below all others. Other columns
    are left out.
    """

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.array([len(t).to_bytes(8, "big") + t[:FIRST_STRIDE] for t in texts], pa.binary()),
                    pa.array([t[FIRST_STRIDE:] for t in texts], pa.binary()),
                ],
                ["doc_id", "row", "text_sha256", "digit", "rest"],
            )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = keyed_schema(docs, "doc_id", "row long, text_sha256 string, digit binary, rest binary")
    rows = stored(numbered.mapInArrow(digits, schema), "copies")

    groups = stored(_shared(rows.select(F.lit(0).cast("long").alias("group"), "digit", "row")), "copies-groups")
    # Only rows that share their first digit bring the rest of their text along.
    alike = rows.select("row", "digit").join(groups.drop("group"), "digit").select("row", "next")
    left = stored(alike.join(rows.select("row", "rest"), "row").select("row", F.col("next").alias("group"), "rest"), "copies-0")
    ended, stride, turn = [], FIRST_STRIDE, 0
    while True:
        ended.append(left.where(F.length("rest") == 0).select("row", "group"))
        going = left.where(F.length("rest") > 0)
        if going.isEmpty():
            break
        stride, turn = stride * GROWTH, turn + 1
        cut = going.select(
            "row", "group", F.substring("rest", 1, stride).alias("digit"), F.expr(f"substring(rest, {stride + 1})").alias("rest")
        )
        groups = stored(_shared(cut.select("group", "digit", "row")), f"copies-groups-{turn}")
        step = cut.join(groups, ["group", "digit"]).select("row", F.col("next").alias("group"), "rest")
        left = stored(step, f"copies-{turn}")

    members = ended[0]
    for more in ended[1:]:
        members = members.unionByName(more)
    members = members.join(rows.select("row", "doc_id"), "row")
    best = F.max(F.struct("doc_id", "row"))
    sums = members.groupBy("group").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    members = members.join(sums, "group").select("row", "best", "group_size")
    return (
        rows.select("row", "doc_id", "text_sha256")
        .join(members, "row", "left")
        .select(
            "doc_id",
            F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.coalesce("best.row", "row") == F.col("row")).alias("kept"),
            "text_sha256",
        )
    )


def _shared(digits: DataFrame) -> DataFrame:
    """The groups after a split that hold more than one row; ``next`` names them by their first row."""
    sums = digits.groupBy("group", "digit").agg(F.min("row").alias("next"), F.count(F.lit(1)).alias("_n"))
    return sums.where("_n > 1").drop("_n")
