"""Columns that the ready-made jobs add to what their operators return, against plain Python."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from tallyfeed.llm import attention_scores as scores
from tallyfeed.llm import jobs
from tallyfeed.llm.subwords import WORD_TOKENIZER, tokenizer_file


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    odd_docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_checksums_of_pieces(spark, folder, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(None, WORD_TOKENIZER))
    texts = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text, *_ in odd_rows}
    pieces = jobs.packed_sequences(spark, folder).collect()
    for p in pieces:
        ids = np.array(texts[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(ids.tobytes()) and p.doc_tokens == len(texts[p.doc_id])
    assert sum(p.length for p in pieces) == sum(len(texts[doc]) for doc, *_ in odd_rows)


def test_notices_of_documents(spark, folder, odd_rows):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = sorted(jobs.licence_notices(spark, folder).collect(), key=lambda r: (r.doc_id, r.n_words))
    for r, (_, text, *_) in zip(got, sorted(odd_rows, key=lambda r: r[0])):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
        places = [k for k, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert r.labels.split(",") == sorted(set(r.labels.split(","))) and (r.score == 1) >= bool(found)


def test_texts_held_out(spark, folder, odd_rows):
    fold = lambda doc, n: zlib.crc32(str(doc).encode()) % n
    languages = jobs.document_languages(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in languages) == sorted((doc, fold(doc, 5) == 0) for doc, *_ in odd_rows)
    scored = jobs.document_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in scored) == sorted((doc, fold(doc, 7) == 2) for doc, *_ in odd_rows)


def test_attention_score_equals_a_plain_loop():
    rng = np.random.default_rng(2)
    p = scores.first_parameters(3)
    p["near"], p["bias"] = rng.normal(size=scores.WINDOW).astype("f4"), rng.normal(size=scores.CLASSES).astype("f4")
    classes = rng.integers(0, scores.CLASSES, scores.TOKENS + 1)
    model = scores.AttentionModel(p, classes, rng.integers(0, 50, scores.TOKENS).astype(float))
    texts = [rng.integers(0, scores.TOKENS - 1, n) for n in (0, 1, 23, 24, 25, 90)]
    for text, got in zip(texts, model.score(texts)):
        seen, total = [scores.END, *text], 0.0
        for k, target in enumerate([*text, scores.END]):
            first = max(0, (k // scores.STEP + 1) * scores.STEP - scores.WINDOW)
            near = [model.near[-1, scores.WINDOW - 1 - (k - j)] for j in range(first, k + 1)]
            weight = np.exp([model.query[seen[k]] @ model.key[seen[j]] + n for j, n in zip(range(first, k + 1), near)])
            context = weight @ model.value[seen[first : k + 1], :-1] / weight.sum()
            hidden = np.append(np.maximum(context + model.own[seen[k], :-1], 0), 1)
            guess = hidden @ model.out
            total += guess[classes[target]] - np.log(np.exp(guess).sum()) + model.within[target]
        assert got == pytest.approx(total / np.log(10), rel=1e-4)


def plain_loss(p, x, y, classes):
    """The mean loss of windows, place by place, in double precision."""
    losses = []
    for xs, ys in zip(x, y):
        for row, target in enumerate(ys):
            k = row + scores.WINDOW - scores.STEP
            if target == scores.PAD:
                continue
            seen = [j for j in range(k + 1) if xs[j] != scores.PAD]
            e = p["embed"][xs[seen]]
            weight = np.exp(e @ p["key"] @ (p["embed"][xs[k]] @ p["query"]) + p["near"][[k - j for j in seen]])
            hidden = np.maximum(weight @ (e @ p["value"]) / weight.sum() + p["embed"][xs[k]] @ p["own"], 0)
            guess = hidden @ p["out"] + p["bias"]
            losses.append(np.log(np.exp(guess).sum()) - guess[classes[target]])
    return np.mean(losses)


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 40, n) for n in (5, 30)]
    x, y, _ = scores.text_windows(texts)
    classes = rng.integers(0, scores.CLASSES, scores.TOKENS + 1)
    fitting = scores.Fitting(scores.first_parameters(4), classes)
    before = {k: a.astype("f8") for k, a in fitting.p.items()}
    fitting.learn(x, y, 0.0)
    for name, (mean, _) in fitting.moments.items():
        # The first moment starts at a tenth of the slope.
        slope = 10 * mean
        for at in np.argsort(-np.abs(slope), axis=None)[[0, 3, 9]]:
            place = np.unravel_index(at, slope.shape)
            ends = []
            for step in (1e-5, -1e-5):
                moved = before | {name: before[name].copy()}
                moved[name][place] += step
                ends.append(plain_loss(moved, x, y, classes))
            assert slope[place] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=2e-2, abs=1e-4), (name, place)
