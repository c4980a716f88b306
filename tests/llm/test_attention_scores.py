from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfeed.llm import attention_scores as scores


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "")
    return [w for w in lower.split(" ") if w] + ["<end>"]


def test_word_scores_equal_the_formula(odd_docs, odd_rows):
    counts = Counter(w for doc, text, *_ in odd_rows if doc % 2 for w in words_of(text))
    n, v = sum(counts.values()), len(counts)
    want = []
    for doc, text, *_ in odd_rows:
        words = words_of(text)
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        want.append((doc, len(words), sum(w in counts for w in words), n, pytest.approx(base)))
    # With few words sent to all tasks, most of them go through the join.
    rows = scores.score_texts(odd_docs, F.col("doc_id") % 2 == 1, common=5).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want, key=lambda r: r[:2])
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_every_token_is_scored_once():
    texts = [np.arange(n) + 1000 * n for n in (0, 1, 47, 48, 49, 500)]
    x, y, owner = scores.text_windows(texts)
    for k, text in enumerate(texts):
        got = y[owner == k].ravel()
        assert got[got != scores.PAD].tolist() == [*text, scores.END]
        inputs = x[owner == k]
        for row, targets in zip(inputs, y[owner == k]):
            both = [t for t in row if t != scores.PAD]
            assert both == [scores.END, *text][[scores.END, *text].index(both[0]) :][: len(both)]
            assert (row[scores.WINDOW - scores.STEP :][targets == scores.PAD] == scores.PAD).all()


def plain_losses(p: dict[str, np.ndarray], classes: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[float]:
    """What each target's class costs, one place after the other."""
    losses, context = [], scores.WINDOW - scores.STEP
    for inputs, targets in zip(x, y):
        e = p["embed"][inputs]
        for i, target in enumerate(targets, context):
            if target != scores.PAD:
                seen = [j for j in range(i + 1) if inputs[j] != scores.PAD]
                weight = np.exp([e[i] @ p["query"] @ (e[j] @ p["key"]) + p["near"][i - j] for j in seen])
                hidden = np.maximum(weight @ e[seen] @ p["value"] / weight.sum() + e[i] @ p["own"], 0)
                guess = hidden @ p["out"] + p["bias"]
                losses.append(np.log(np.exp(guess).sum()) - guess[classes[target]])
    return losses


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(5)
    x, y, _ = scores.text_windows([rng.integers(30, size=n) for n in (3, 800, 20)])
    assert len(x) > scores.BLOCK
    classes = rng.integers(scores.CLASSES, size=scores.TOKENS + 1)
    start = scores.first_parameters()
    start["near"] += rng.normal(size=scores.WINDOW).astype("f4")
    tokens, slopes = scores.Fitting(start, classes).slopes(x, y)
    assert tokens.tolist() == [*range(30), scores.END, scores.PAD]
    plain = {k: a.astype("f8") for k, a in start.items()}
    for name, slope in slopes.items():
        row = 7 if name == "embed" else 1
        at = (row,) if slope.ndim == 1 else (row, 3)
        means = []
        for change in (1e-4, -1e-4):
            plain[name][at] += change
            means.append(np.mean(plain_losses(plain, classes, x, y)))
            plain[name][at] -= change
        assert slope[at] == pytest.approx((means[0] - means[1]) / 2e-4, rel=1e-3, abs=1e-6), name


def test_score_equals_a_plain_loop():
    rng = np.random.default_rng(6)
    texts = [rng.integers(30, size=n) for n in (0, 3, 60)]
    classes, counts = rng.integers(scores.CLASSES, size=scores.TOKENS + 1), rng.integers(9, size=scores.TOKENS)
    p = scores.first_parameters()
    share = (counts + 0.5) / np.bincount(classes[:-1], counts + 0.5)[classes[:-1]]
    want = []
    for text in texts:
        x, y, _ = scores.text_windows([text])
        want.append((np.log(share[[*text, scores.END]]).sum() - sum(plain_losses(p, classes, x, y))) / np.log(10))
    assert scores.AttentionModel(p, classes, counts).score(texts) == pytest.approx(want, rel=1e-5)


def test_layer_learns_from_context():
    """Texts alternate between two halves of 200 tokens and keep to an even or odd step that only their context tells."""
    rng = np.random.default_rng(0)

    def text() -> np.ndarray:
        kind = rng.integers(2)
        return np.array([(100 * (k % 2) + 2 * rng.integers(50) + kind) for k in range(150)])

    texts = [text() for _ in range(400)]
    x, y, _ = scores.text_windows(texts[:300])
    classes = scores.token_classes(x, y)
    counts = np.bincount(np.concatenate(texts[:300]), minlength=scores.TOKENS).astype(float)
    model = scores.AttentionModel(scores.fit(x, y, classes, epochs=8), classes, counts)
    unseen = model.score(texts[300:]).sum() / (100 * 151)
    assert unseen > math.log10(1 / 200) + 0.4  # above what counts alone can reach
    whole = model.score([np.array([7, 8, t]) for t in range(scores.TOKENS)])
    before = model.score([np.array([7, 8])])[0]
    assert np.isfinite(whole).all() and np.isfinite(before)
    long, short = model.score([np.tile(texts[0], 40), texts[1]])
    assert short == pytest.approx(model.score([texts[1]])[0], rel=1e-5) and long < short


def test_every_training_text_counts(spark):
    """The texts are made up for the test; most have no id."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["red", "green", "blue", "one", "two"], k=k % 90)) for k in range(4000)]
    frame = spark.createDataFrame([(None if k % 3 else k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    ids = scores.text_ids(frame)
    tokens, counts = scores.count_neighbours(ids)
    pieces = scores.piece_ids(None)
    x, y, _ = scores.text_windows([np.frombuffer(pieces.text(t.encode()), "<u4") for t in texts])
    want_tokens, want = scores.neighbour_counts(x, y)
    real = want_tokens != scores.PAD
    assert tokens[tokens != scores.PAD].tolist() == want_tokens[real].tolist()
    # Padding differs in nothing but how often it stands beside itself.
    assert (counts[tokens != scores.PAD] == want[real]).all()

    in_texts = np.bincount([i for t in texts for i in [*np.frombuffer(pieces.text(t.encode()), "<u4"), scores.END]], minlength=scores.TOKENS)
    assert scores.token_counts(tokens, counts).tolist() == in_texts.tolist()

    start, classes = scores.first_parameters(), scores.grouped(tokens, counts)
    fitted = scores.fit_round(ids, start, classes, 0.01)
    assert [k for k in tokens if k != scores.PAD and (fitted["embed"][k] == start["embed"][k]).all()] == []
    again = scores.fit_round(ids, start, classes, 0.01)
    assert all((fitted[k] == again[k]).all() for k in start)


def test_no_rows(no_docs, odd_docs):
    assert scores.score_texts(no_docs, F.lit(True)).count() == 0
    nothing_learned = scores.score_texts(odd_docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in nothing_learned} == {(0, 0)}
    assert all(r.base_score == 0 for r in nothing_learned)
