from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, scratch_dir):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [(k, text(60), "en", rng.choice("ab")) for k in range(200)]
    near = text(3000)
    rows += [(300, rows[0][1].upper(), None, "a"), (301, "12 34", "en", "a"), (302, None, None, None), (303, near, "en", "b"), (304, near + " more", "en", "b")]
    rows += rows[5:8]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    frame.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    docs, seen = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch_dir)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        seen.append(Counter(r.doc_id for r in docs.collect()))
    clean = set(range(1, 200))
    assert seen[0] == Counter(r[0] for r in rows) - Counter([301, 302])
    assert seen[1] == Counter([*clean, 300, 303, 304])
    assert seen[2] == Counter([*clean, 300, 303])
    assert set(seen[3]) <= set(seen[2]) and set(seen[4]) == set(seen[3])
    assert corpus_pipeline.run(spark, scratch_dir).agg({"length": "sum"}).first()[0] == docs.agg({"length": "sum"}).first()[0]


def test_language_stage_fills_in_labels_and_keeps_unlabelled_corpora(spark, scratch_dir):
    texts = {"aa": "kalo miten urka", "bb": "schoei ndein tenüb"}
    rows = [(k, texts[lang], lang if k % 3 else None) for k, lang in enumerate(["aa", "bb"] * 20)] + [(99, "1 2 3", "aa"), (100, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.in_known_languages(spark, docs, scratch_dir).collect()}
    assert got == {k: ["aa", "bb"][k % 2] for k in range(40)}
    bare = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert {r.doc_id: r.lang for r in corpus_pipeline.in_known_languages(spark, bare, scratch_dir).collect()} == dict.fromkeys(range(40))
