from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallyfeed.llm.mixing import mix_sources, mixed_documents


def words_in(text: str | None) -> int:
    return len([w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w])


def shares(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets found by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_sources = {}, sum(sizes.values()), set(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return target


def test_sources_reach_their_targets(odd_docs, odd_rows):
    rows = mix_sources(odd_docs).collect()
    sizes = Counter()
    for _, text, _, source in odd_rows:
        sizes[source] += words_in(text)
    want = shares(sizes)
    taken = Counter()
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted((d, words_in(t)) for d, t, *_ in odd_rows)
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2
    assert sorted(rows, key=str) == sorted(mix_sources(odd_docs.repartition(7)).collect(), key=str)


def test_mixed_texts_have_the_words_taken(odd_docs):
    taken = defaultdict(int)
    for r in mix_sources(odd_docs).collect():
        taken[r.doc_id] += r.taken
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id] += words_in(r.text)
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in got.items() if v}


def test_odd_sources(spark, no_docs):
    assert mix_sources(no_docs).count() == 0 and mixed_documents(no_docs).count() == 0
    frame = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "!", None), (None, "x y", None)], "doc_id long, text string, source string")
    rows = {r.doc_id: (r["size"], r.source_size, round(r.target, 6), r.taken) for r in mix_sources(frame).collect()}
    assert rows == {1: (0, 0, 0.0, 0), 2: (0, 0, 0.0, 0), 3: (1, 3, 3.0, 1), None: (2, 3, 3.0, 2)}


def test_one_source_of_equal_documents(spark):
    rng = random.Random(1)
    rows = [(k, "w " * 7, "big" if rng.random() < 0.9 else "small") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(frame, weights=(1, 1)).groupBy("source").sum("taken", "size").collect()
    size = {r.source: r["sum(size)"] for r in out}
    taken = {r.source: r["sum(taken)"] for r in out}
    small = min(3 * size["small"], 3000 * 7 / 2)
    assert abs(taken["small"] - small) <= 1 and abs(taken["big"] - (21000 - small)) <= 1


def test_one_document_is_cut_where_many_share_an_id(spark):
    """The texts are made up for the test: all without an id, some of them the same."""
    rows = [(None, f"w{k % 400} " * 10, "ab"[k % 2]) for k in range(1000)] + [(None, "same text here", "c")] * 500
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    out = mix_sources(frame, weights=(7, 2, 0.313)).collect()
    cut = Counter(r.source for r in out if r.taken % r["size"])
    taken, target = Counter(), {r.source: r.target for r in out}
    for r in out:
        taken[r.source] += r.taken
    assert cut and max(cut.values()) == 1
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)


def test_columns_of_any_name_come_back(spark):
    rows = [(k, f"a b c {k}", "ab"[k % 2], k, "s", 1.5, True, k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Size int, target string, passes double, _row boolean, doc long")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    whole = {r[0]: tuple(r) for r in docs.collect()}
    assert all(tuple(r)[:1] + tuple(r)[2:] == whole[r.doc_id][:1] + whole[r.doc_id][2:] for r in mixed.collect())
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "passes", "_row", "doc", "size", "source_size", "target", "taken"]


def test_sources_are_cut_in_the_order_of_their_keys(spark):
    """The documents taken are the first of a full sort by key, as often as the source fits."""
    rng = random.Random(6)
    rows = [(k, " ".join("w" * rng.randint(1, 9)), rng.choice("aaab")) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    keys = dict(docs.selectExpr("doc_id", "xxhash64(7, doc_id, text)").collect())
    mixed = {r.doc_id: r for r in mix_sources(docs).collect()}
    for source in "ab":
        ordered = sorted((k for k, _, s in rows if s == source), key=lambda k: keys[k] % 2**64)
        budget = round(mixed[ordered[0]].target)
        passes, rest = divmod(budget, mixed[ordered[0]].source_size)
        for k in ordered:
            part = min(rest, mixed[k]["size"])
            rest -= part
            assert mixed[k].taken == passes * mixed[k]["size"] + part
