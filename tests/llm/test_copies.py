from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyfeed.llm.components import connected_components
from tallyfeed.llm.exact_copies import exact_copies
from tallyfeed.llm.fingerprints import linked_prints, near_copies
from tallyfeed.llm.vector_links import TABLES, buckets, may_link, met_before, near_vectors, short_codes


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def reached(n: int, links) -> list[int]:
    """The lowest number that each of ``n`` reaches, found by walking."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = [-1] * n
    for k in range(n):
        todo = [k] if out[k] < 0 else []
        while todo:
            x = todo.pop()
            if out[x] < 0:
                out[x] = k
                todo += near[x]
    return out


def test_exact_copies(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc, text, *_ in odd_rows:
        groups[lower(text)].append(doc)
    want = []
    for text, docs in groups.items():
        best = max(docs)
        for k, doc in enumerate(sorted(docs)):
            want.append((doc, best, len(docs), k == len(docs) - 1, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_copies(odd_docs).collect())) == sorted(want)


def test_texts_that_part_late_are_no_copies(spark):
    long = "ab" * 20_000
    texts = [long, long, long + "x", long + "y", long[:-1], "ab" * 32, "ab" * 32 + "c", "AB" * 32]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies(frame).collect()}
    assert got == {0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (3, 1), 4: (4, 1), 5: (7, 2), 6: (6, 1), 7: (7, 2)}


def simhash(text: str | None, words: int = 3) -> int:
    found = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in lower(text)).split(" ") if w]
    shingles = [" ".join(found[k : k + words]) for k in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_equal_all_pairs(odd_docs, odd_rows):
    docs = sorted({r[0]: r[1] for r in odd_rows}.items())
    prints = [simhash(t) for _, t in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    root = reached(len(docs), links)
    want = {doc: (f"{p:016x}", docs[r][0]) for (doc, _), p, r in zip(docs, prints, root)}
    rows = near_copies(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == want


def test_linked_prints_find_every_component(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(2500)}
    for p in list(prints)[:500]:
        for _ in range(3):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    own = np.array(sorted(prints), "u8")
    links = [(i, int(j)) for i in range(len(own)) for j in np.flatnonzero(np.bitwise_count(own ^ own[i]) <= 2) if j < i]
    frame = spark.createDataFrame([(int(p),) for p in own.view("i8")], "print long")
    place = {int(p): k for k, p in enumerate(own.view("i8"))}
    found = [(place[r.a], place[r.b]) for r in linked_prints(frame, len(own), 2).collect()]
    assert set(found) <= {(a, b) for x in links for a, b in (x, x[::-1])} | {(a, b) for a, b in found if reached(len(own), links)[a] == reached(len(own), links)[b]}
    assert reached(len(own), found) == reached(len(own), links)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, 1000 + k) for k in range(1, 200)] + [(5000, 5000), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(301)} | {1000 + k: 1000 for k in range(200)}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 48))
    x = np.concatenate([centres + 0.12 * rng.normal(size=centres.shape) * rng.random((60, 1)) for _ in range(6)] + [centres[:5]])
    vectors = [row.tolist() for row in x.astype("f4")]
    vectors += [None, [], [0.0] * 48, [float("nan")] + [1.0] * 47, [float("inf")] * 48, [None] + [1.0] * 47, [1.0, 0.0], [2.0, 0.0]]
    frame = spark.createDataFrame([(k * 2, v, "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, node string")
    unit = x.astype("f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = [tuple(p) for p in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))] + [(len(vectors) - 2, len(vectors) - 1)]
    count = np.bincount(np.ravel(near), minlength=len(vectors))
    rows = sorted(near_vectors(frame).collect())
    assert [r.vec_id for r in rows] == [2 * k for k in range(len(vectors))]
    found = np.array([r.n_links for r in rows])
    assert (found <= count).all() and found.sum() >= 0.97 * count.sum()
    root = reached(len(vectors), near)
    assert np.mean([r.component_id == 2 * k for r, k in zip(rows, root)]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [1, 2, 5, 64, 100])
def test_short_codes_miss_no_link(width):
    """In small and large runs, each vector with a close one is kept; of unrelated wide ones, few are."""
    rng = np.random.default_rng(width)
    x = unit(rng.normal(size=(600, width)))
    x[1::2] = unit(x[::2] + rng.random((300, 1)) * unit(rng.normal(size=(300, width))))
    starts = np.array([0, 2, 4, 10, 40, 300, 599])
    run = np.searchsorted(starts, np.arange(600), "right")
    linked = ((x @ x.T >= 0.95) & (run[:, None] == run) & ~np.eye(600, dtype=bool)).any(axis=1)
    kept = may_link(short_codes(x), starts, 0.95)
    assert kept[linked].all() and not kept[599]
    unrelated = short_codes(unit(rng.normal(size=(600, width))))
    assert width < 64 or may_link(unrelated, np.arange(0, 600, 2), 0.95).mean() < 0.02


def test_earlier_meetings():
    keys = np.random.default_rng(4).integers(0, 4000, (40, 50))
    for bucket in (0, 1, 2000, 4000):
        met = met_before(keys, bucket)
        for i in range(40):
            for j in range(i):
                assert met[i, j] == bool({k for k in keys[i] if k < bucket} & set(keys[j]))


@pytest.mark.parametrize("hashes", TABLES)
def test_buckets_find_pairs_at_the_limit(hashes):
    rng = np.random.default_rng(hashes)
    a, other = unit(rng.normal(size=(1000, 64))), rng.normal(size=(1000, 64))
    other = unit(other - (other * a).sum(axis=1, keepdims=True) * a)
    left, right = (buckets(v, TABLES[hashes], hashes) for v in (a, 0.95 * a + np.sqrt(1 - 0.95**2) * other))
    assert (left[:, :, :, None] == right[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.99


def test_vectors_of_one_large_group(spark):
    """More vectors in a bucket than are compared at once, beside small groups and single ones."""
    rng = np.random.default_rng(2)
    sizes = [1600, 60, 3, 2, 1, 1]
    x = np.concatenate([centre + 0.01 * rng.normal(size=(n, 20)) for centre, n in zip(5 * np.eye(6, 20), sizes)])
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = sorted(tuple(r)[:3] for r in near_vectors(frame).collect())
    starts = np.cumsum([0, *sizes[:-1]]).tolist()
    assert got == [(k, n - 1, start) for start, n in zip(starts, sizes) for k in range(start, start + n)]


def test_empty_tables(spark, no_docs):
    assert exact_copies(no_docs).count() == 0 and near_copies(no_docs).count() == 0
    assert near_vectors(no_docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0
