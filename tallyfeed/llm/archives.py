"""Writes web pages to WARC archives and reads records back by an index.

Each task writes its pages to archives of its own, every record compressed by
itself, and returns an index row per record: file, offset and length, address
and digest. Reading starts from the index. The rows wanted are sorted by file
and offset, neighbours are joined into long byte ranges, and only those ranges
are read.
"""

from __future__ import annotations

import gzip
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm.frames import keyed_schema, stored, utf8

ARCHIVE_BYTES = 1 << 30
#: Ranges are joined over gaps up to the first, and not beyond the second.
GAP_BYTES, RANGE_BYTES = 1 << 16, 1 << 23
#: Archive bytes that one task reads, and the fewest worth a task of its own where cores are idle.
TASK_BYTES, LEAST_TASK_BYTES = 1 << 25, 1 << 20
END = b"\r\n\r\n"


def _record_id(page: object) -> str:
    return f"<urn:page:{page}>"


def record(page: object, url: str, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record: the page itself, or only its headers if ``refers_to`` names a page with an equal payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}"]
    head += [f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + END + block + END


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of one record."""
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(END)
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    page = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    kind = fields["WARC-Type"]
    return {
        "page": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": kind, "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": length,
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) below ``folder`` and returns the stored index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is written whole; the others only refer to it. A null html
    is an empty payload, a null url an empty address. Repeated rows are written each;
    of equal pages with the same largest page_id, all are written whole. No pages
    give an empty index. Index: page_id, url,
    payload_digest (SHA-1), file, offset, length. A task that is run again writes
    new files, and the index names only those of the run that counted.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_size"))
    best = digests.where(F.col("_size") >= least_bytes).groupBy(F.col("_digest").alias("_equal"))
    best = best.agg(F.max("page_id").alias("whole"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    rows = rows.join(best, F.col("digest") == F.col("_equal"), "left")
    refers_to = F.when(F.col("whole") != F.col("page_id"), F.col("whole"))
    rows = rows.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to"))
            for page, url, digest, whole, body in zip(*columns, utf8(batch.column("payload"))):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                data = gzip.compress(record(page, url, body, digest, whole, date), 6, mtime=0)
                out.write(data)
                found.append((name, offset, len(data)))
                offset += len(data)
            names, offsets, lengths = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("digest"), pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["page_id", "url", "payload_digest", "file", "offset", "length"],
            )
        if out is not None:
            out.close()

    schema = keyed_schema(pages, "page_id", "url string, payload_digest string, file string, offset long, length long")
    return stored(rows.mapInArrow(run, schema), "warc-index")


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Joins sorted (file, offset, length): places a to b, and the bytes from start to end that hold them."""
    a = 0
    for b in range(1, len(places) + 1):
        start, end = places[a][1], places[b - 1][1] + places[b - 1][2]
        if b < len(places):
            file, offset, length = places[b]
            if file == places[a][0] and offset - end <= GAP_BYTES and offset + length - start <= RANGE_BYTES:
                continue
        yield a, b, start, end
        a = b


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that the rows of ``index`` name from the archives below ``folder``.

    Returns page_id, url, record_type, refers_to, payload_digest and payload_bytes
    as the records state them, and the payload, null where a record refers to another.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    names = ["page", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            wanted = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for a, b, start, end in ranges(wanted):
                if wanted[a][0] != name:
                    name = wanted[a][0]
                    source = store.open_input_file(f"{top}/{name}")
                data = source.read_at(end - start, start)
                found = [parse_record(gzip.decompress(data[o - start : o - start + n])) for _, o, n in wanted[a:b]]
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], k) for c, k in zip(names, kinds)], names)

    schema = "page string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    # Spark would size the tasks by the index, which is small beside the records.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(size / TASK_BYTES), min(index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / LEAST_TASK_BYTES)))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    read = places.mapInArrow(run, schema)
    return read.withColumn("refers_to", F.col("refers_to").cast(id_type)).select(
        F.expr(f"try_cast(page as {id_type})").alias("page_id"), *names[1:]
    )
