"""Labels the languages of texts, word by word.

Every word gets a score for each language from its groups of letters, counted in
labelled texts. The script of its letters leaves only languages that use it. The
best path through a text's words, where each change of language costs a penalty,
gives spans of one language each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm.frames import keyed_schema

WORD = re.compile(r"[^\W\d_]+")
#: First character of each script's range; a range ends where the next begins.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFE70: "arabic", 0xFF00: "latin", 0xFF66: "kana", 0x10000: "other", 0x20000: "han",
}
_STARTS, _NAMES = np.array(list(SCRIPTS)), sorted(set(SCRIPTS.values()))
_SCRIPT = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
#: Letter groups of 1 to 4 letters fall into so many counters; those after them count letters by script.
COUNTERS = 1 << 15
SIZES = (1, 2, 3, 4)
#: A language uses a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01
SWITCH = 14.0
FOREIGN = -25.0


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each letter group its word and counter; for each word its script and number of letters."""
    lengths = np.array([len(w) for w in words]) + 2
    code = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    word = np.repeat(np.arange(len(words)), lengths)
    owner, counter = [], []
    for n in SIZES:
        if len(code) < n:
            break
        mix = np.full(len(code) - n + 1, n, "u8")
        for k in range(n):
            mix = (mix ^ code[k : len(code) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mix ^= mix >> np.uint64(29)
        inside = word[: len(mix)] == word[n - 1 :]
        owner.append(word[: len(mix)][inside])
        counter.append((mix[inside] % np.uint64(COUNTERS)).astype("i8"))
    starts = np.cumsum(lengths) - lengths
    script = _SCRIPT[np.searchsorted(_STARTS, code[starts + 1], "right") - 1]
    letters = np.array([sum(map(str.isalpha, w)) for w in words])
    return np.concatenate(owner), np.concatenate(counter), script, letters


def count_letters(docs: DataFrame) -> DataFrame:
    """Counts (lang, counter, n) of letter groups and scripts over all ``docs`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def add(lang: str, words: Counter) -> None:
            found = list(words)
            n = np.fromiter(words.values(), "i8", len(words))
            word, counter, script, letters = letter_groups(found)
            total = totals.setdefault(lang, np.zeros(COUNTERS + len(_NAMES), "i8"))
            total += np.bincount(counter, n[word], len(total)).astype("i8")
            total += np.bincount(COUNTERS + script, n * letters, len(total)).astype("i8")

        seen: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words = seen.setdefault(lang, Counter())
                words.update(WORD.findall((text or "").lower()))
                if len(words) > 200_000:
                    add(lang, seen.pop(lang))
        for lang, words in seen.items():
            if words:
                add(lang, words)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "counter", "n"])

    counts = docs.where("lang is not null").select("text", "lang").mapInArrow(run, "lang string, counter long, n long")
    return counts.groupBy("lang", "counter").agg(F.sum("n").alias("n"))


class Places(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


class LanguageModel:
    """Scores of words for each language, and the best labels of a text."""

    def __init__(self, counts: list[tuple[str, int, int]], keep: int = 600_000):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: k for k, lang in enumerate(self.languages)}
        table = np.zeros((len(self.languages), COUNTERS + len(_NAMES)))
        for lang, counter, n in counts:
            table[place[lang], counter] = n
        groups, letters = table[:, :COUNTERS] + 0.5, table[:, COUNTERS:]
        self.weights = np.log(groups / groups.sum(axis=1, keepdims=True)).T.astype("f4")
        uses = letters >= SCRIPT_SHARE * np.maximum(1, letters.sum(axis=1, keepdims=True))
        # A script that no language uses tells nothing about any.
        self.foreign = np.where(uses | ~uses.any(axis=0), 0, FOREIGN).T
        self.keep = keep
        self.clear()

    def clear(self) -> None:
        self.place = Places()
        self.scores = np.zeros((0, len(self.languages)), "f4")
        self.letters = np.zeros(0, "i8")

    def read(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The places of each text's words in ``scores`` and ``letters``, which hold until the next call.

        Words are looked up as soon as they are cut out, while they are still in the
        processor's cache. ``keep`` bounds those remembered, not those scored.
        """
        if len(self.place) > self.keep:
            self.clear()
        place = self.place.__getitem__
        found = [np.array(list(map(place, WORD.findall((text or "").lower()))), "i8") for text in texts]
        new = list(islice(self.place, len(self.letters), None))
        if new and self.languages:
            self.learn(new)
        return found

    def learn(self, new: list[str]) -> None:
        """Scores the words that follow those already scored."""
        word, counter, script, letters = letter_groups(new)
        scores = np.stack([np.bincount(word, w, len(new)) for w in self.weights[counter].T], axis=1)
        scores = scores / len(SIZES) + self.foreign[script]
        scores -= scores.max(axis=1, keepdims=True)
        scores[letters == 0] = 0
        self.scores = np.concatenate([self.scores, scores.astype("f4")])
        self.letters = np.concatenate([self.letters, letters])

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path."""
        whole = scores.sum(axis=0)
        best = int(whole.argmax())
        # A path that never uses the best language has one stretch more than changes, so
        # another path pays only if some stretch gains more than half of what a change costs.
        gain = np.cumsum(np.ascontiguousarray((scores - scores[:, best : best + 1]).T), axis=1, dtype="f8")
        low = np.minimum(np.minimum.accumulate(gain, axis=1), 0)
        if (gain - low).max(initial=0) <= SWITCH / 2:
            return np.full(len(scores), best)
        back = np.zeros(scores.shape, "i4")
        stay = list(range(scores.shape[1]))
        now = scores[0].tolist()
        for t, row in enumerate(scores[1:].tolist(), 1):
            most = max(now)
            top, other = now.index(most), most - SWITCH
            back[t] = [k if now[k] >= other else top for k in stay]
            now = [(own if own >= other else other) + score for own, score in zip(now, row)]
        out = np.zeros(len(scores), "i8")
        out[-1] = max(stay, key=now.__getitem__)
        for t in range(len(scores) - 1, 0, -1):
            out[t - 1] = back[t, out[t]]
        return out

    def label(self, at: np.ndarray) -> tuple[str, float, list[tuple[str, int, int]]]:
        """For a text that was read: the language with the most letters, its share of them, and all spans (language, first word, words)."""
        if not self.languages:
            return "und", 0.0, []
        letters = self.letters[at]
        if not letters.sum():
            return "und", 0.0, []
        path = self.path(self.scores[at])
        share = np.bincount(path, letters, len(self.languages)) / letters.sum()
        best = int(share.argmax())
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]]).tolist()
        spans = [(self.languages[path[a]], a, b - a) for a, b in zip(cuts, cuts[1:])]
        return self.languages[best], min(1.0, float(share[best])), spans


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model of the labels in ``docs`` (text, lang). Its size depends on the number of labels only."""
    return LanguageModel([tuple(r) for r in count_letters(docs).collect()])


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Labels every whole text of ``docs`` (doc_id, text).

    Returns per row doc_id, lang_pred (``und`` if the text is null or has no
    letter), score (that language's share of the letters) and spans (lang,
    first_word, n_words). Repeated rows are labelled each; other columns are left out.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lang, score, spans = zip(*map(own.label, own.read(part.column("text").to_pylist())))
                spans = [[dict(zip(span.names, s)) for s in x] for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    schema = keyed_schema(docs, "doc_id", "lang_pred string, score double, spans array<struct<lang string, first_word long, n_words long>>")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
