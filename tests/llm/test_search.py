from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyfeed.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, queries, most):
    """Scores every document for every query, one term at a time."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, words = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("window, short, block", [(2048, 64, 16_384), (16, 4, 100), (1, 1, 7)])
def test_ranks_equal_scores_by_hand(spark, odd_rows, monkeypatch, window, short, block):
    rng = random.Random(3)
    # Made-up words, of which the first are in most texts and the last in few.
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words[int(300 * rng.random() ** 4)] for _ in range(rng.choice([3, 30, 200]))) for _ in range(400)]
    docs = [(r[0], r[1]) for r in odd_rows] + [(1000 + k, t) for k, t in enumerate(texts)] + [(2000 + k, texts[7]) for k in range(50)]
    queries = [(k, " ".join(rng.choices(words, k=12)) + " The the") for k in range(12)] + [(50, texts[7]), (51, None), (52, "..."), (53, "nowhere W0"), (54, odd_rows[40][1])]
    for name, value in {"WINDOW": window, "SHORT": short, "BLOCK": block}.items():
        monkeypatch.setattr(search, name, value)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item_id string").repartition(3)
    found = search.search_texts(frame, spark.createDataFrame(queries + queries[:2], "item_id long, text string"), 20)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(docs, queries, 20)


def test_several_passes_and_empty_tables(spark, no_docs, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 2)
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c"), (4, "d")], "doc_id long, text string")
    queries = spark.createDataFrame([(k, t) for k, t in enumerate("abcda")], "item_id int, text string")
    got = sorted((r.item_id, r["rank"], r.doc_id) for r in search.search_texts(docs, queries).collect())
    assert got == [(0, 1, 2), (0, 2, 1), (1, 1, 1), (2, 1, 3), (3, 1, 4), (4, 1, 2), (4, 2, 1)]
    assert search.search_texts(no_docs, queries).count() == 0 == search.search_texts(docs, queries.limit(0)).count()
    same = spark.createDataFrame([(None, "a c"), (5, "a c"), (None, None), (6, "b")], "doc_id long, text string")
    assert [r.doc_id for r in search.search_texts(same, queries.where("item_id = 2")).orderBy("rank").collect()] == [5, None]
