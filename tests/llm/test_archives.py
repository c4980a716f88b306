from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

from tallyfeed.llm.archives import ranges, read_records, write_archives

#: Made up for the test: pages that are null, short, equal, or hold what looks like record headers.
PAGES = [
    (1, "http://a/1", None), (2, "http://a/2", ""), (3, None, "short"), (4, "http://a/4", "short"),
    (5, "http://a/5", "é" * 500), (6, "http://a/6", "é" * 500), (9, "http://a/ 9\r\nx: y", "é" * 500), (7, "http://b/7", "x" * 999), (8, "http://b/8", "x" * 999),
    (10, "http://b/10", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 50), (11, "http://b/11", "long " * 200_000), (12, "http://c", "long " * 200_000),
]


def test_pages_come_back_through_the_index(spark, scratch_dir):
    frame = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = write_archives(frame, f"file://{scratch_dir}/warc")
    assert index.count() == len(PAGES)
    largest = defaultdict(int)
    for page, _, html in PAGES:
        largest[html or ""] = max(largest[html or ""], page)
    rows = {r.page_id: r for r in read_records(index, f"file://{scratch_dir}/warc").collect()}
    assert len(rows) == len(PAGES)
    for page, url, html in PAGES:
        r, body = rows[page], (html or "").encode()
        revisit = len(body) >= 1000 and largest[html] != page
        assert (r.record_type, r.refers_to) == (("revisit", largest[html]) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest, r.url) == (len(body), hashlib.sha1(body).hexdigest(), " ".join((url or "").split()))
        assert r.payload is None if revisit else bytes(r.payload) == body
    some = read_records(index.where("page_id in (5, 11)"), f"file://{scratch_dir}/warc").collect()
    assert {r.page_id for r in some} == {5, 11}
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch_dir, "warc").glob("*.warc.gz"))
    assert whole.count(b"WARC-Type: ") == len(PAGES)


def test_no_pages(spark, scratch_dir):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch_dir}/none")
    assert read_records(index, f"file://{scratch_dir}/none").count() == 0


def test_ranges_join_neighbours_only():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 10**7, 5), ("b", 0, 3), ("b", 4, 3)]
    assert list(ranges(places)) == [(0, 2, 0, 20), (2, 3, 10**7, 10**7 + 5), (3, 5, 0, 7)]
