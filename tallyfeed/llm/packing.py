"""Packs tokenized documents into training windows of a fixed length.

Each task packs its own partition in one pass over a bounded number of open
windows. A document longer than a window fills whole windows first; what is
left of it goes, uncut, into the open window where it fits best. When it fits
nowhere, the fullest window is closed and a new one opened. At the end the open
windows are poured together, cutting documents at the window's edge, so that a
partition leaves at most one window with room.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tallyfeed.llm.frames import keyed_schema, utf8
from tallyfeed.llm.subwords import piece_ids

#: A piece: document id, its tokens before the piece, the piece's ids, the document's tokens.
Piece = tuple[object, int, bytes, int]
WIDTH = 4  # bytes of an id


def windows(documents: Iterable[tuple[object, bytes]], size: int, room: int) -> Iterator[list[Piece]]:
    """Closed windows of at most ``size`` ids, from (document id, ids); ``room``: windows held open."""
    full = size * WIDTH
    open_windows: list[tuple[int, list[Piece]]] = []  # bytes used, pieces
    for doc, ids in documents:
        total = len(ids) // WIDTH
        whole = len(ids) // full * full
        for at in range(0, whole, full):
            yield [(doc, at // WIDTH, ids[at : at + full], total)]
        if not (rest := len(ids) - whole):
            continue
        piece = (doc, whole // WIDTH, ids[whole:], total)
        best, used = -1, -1
        for k, (u, _) in enumerate(open_windows):
            if used < u <= full - rest:
                best, used = k, u
        if best >= 0:
            open_windows[best][1].append(piece)
            open_windows[best] = (used + rest, open_windows[best][1])
            continue
        if len(open_windows) == room:
            fullest = max(range(room), key=lambda k: open_windows[k][0])
            yield open_windows.pop(fullest)[1]
        open_windows.append((rest, [piece]))
    poured: list[Piece] = []
    used = 0
    for _, pieces in open_windows:
        for doc, start, ids, total in pieces:
            while ids:
                part = ids[: full - used]
                poured.append((doc, start, part, total))
                start, ids, used = start + len(part) // WIDTH, ids[len(part) :], used + len(part)
                if used == full:
                    yield poured
                    poured, used = [], 0
    if poured:
        yield poured


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2, size: int = 4096, open_windows: int = 256
) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    A document's tokens are those of its whole text and then ``end_id``; a null
    text counts as empty, so every row has at least one token. Returns one row per
    piece: doc_id, start (the document's tokens before it), length, doc_tokens,
    sequence_id, offset (the piece's place in its sequence, without gaps from 0)
    and ids (little-endian unsigned 32-bit). Repeated rows are packed as often as
    they occur. Other columns are left out; an empty table gives no rows.
    """
    source = docs.select("doc_id", "text")
    schema = keyed_schema(docs, "doc_id", "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = piece_ids(tokenizer_dir), end_id.to_bytes(WIDTH, "little")
        texts = (
            (doc, ids.text(text) + end)
            for batch in batches
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")))
        )
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for pieces in windows(texts, size, open_windows):
            offset = 0
            for doc, start, part, total in pieces:
                rows.append((doc, start, len(part) // WIDTH, total, sequence, offset, part))
                offset += len(part) // WIDTH
            sequence += 1
            if len(rows) >= 1000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        doc, *numbers, ids = zip(*rows)
        arrays = [pa.array(doc, id_type), *(pa.array(x, pa.int64()) for x in numbers), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return source.mapInArrow(run, schema)
