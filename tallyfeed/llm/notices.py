"""Finds licence notices in texts, also when they are misspelt.

A text is reduced to its lower-cased words, joined by single spaces. Phrases are
looked up there as they are. Notices may differ by a few letters: cut into one
part more than the letters that may be wrong, at least one part must stand in
the text unharmed. Only around such parts does a regular expression with bounded
errors decide, and tell where the notice stands.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyfeed.llm.frames import keyed_schema, utf8

#: Phrases looked up word by word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices searched with errors, with their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "no rights reserved": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "general public license": "gpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under the apache license": "apache",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: One wrong letter is allowed for so many letters of a notice.
LETTERS_PER_ERROR = 12
#: Shorter notices that may have two, as two swapped letters count twice. Codes such as "cc by sa" may not: they differ by a letter.
ERRORS = {
    "all rights reserved": 2,
    "no rights reserved": 2,
    "general public license": 2,
    "mozilla public license": 2,
    "eclipse public license": 2,
}

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def word_line(text: bytes) -> bytes:
    """The words of a text, lower-cased, each between single spaces."""
    words = text.translate(_TO_WORDS).split()
    return b" " + b" ".join(words) + b" " if words else b" "


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Each place where ``phrase`` stands in ``line``, overlaps included."""
    at = line.find(phrase)
    while at >= 0:
        yield at
        at = line.find(phrase, at + 1)


class Notice:
    def __init__(self, text: str, label: str):
        self.label, self.line = label, f" {text} ".encode()
        self.errors = ERRORS.get(text, len(text) // LETTERS_PER_ERROR)
        # Two errors can turn "of" into "no" and "legal" into "all", so with two a short first word may have swapped letters only.
        first = text.split()[0]
        swapped = {first[:k] + first[k + 1] + first[k] + first[k + 2 :] for k in range(len(first) - 1)} if len(first) > 2 else set()
        self.firsts = tuple(f" {w} ".encode() for w in {first, *swapped}) if text in ERRORS and len(first) < 4 else (b"",)
        cuts = [round(k * len(self.line) / (self.errors + 1)) for k in range(self.errors + 2)]
        self.seeds = [(a, self.line[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b)(?: %s ){e<=%d}" % (regex.escape(text.encode(), literal_spaces=True), self.errors))

    def spans(self, line: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place of the notice in a line of words."""
        tried: set[int] = set()
        for offset, seed in self.seeds:
            for at in places(line, seed):
                start = max(0, at - offset - self.errors)
                if start in tried:
                    continue
                tried.add(start)
                found = self.pattern.search(line, start, at - offset + len(self.line) + self.errors)
                if found and (sum(found.fuzzy_counts) < 2 or found.group().startswith(self.firsts)):
                    yield found.start(), found.end(), sum(found.fuzzy_counts)


@lru_cache(maxsize=4)
def _compiled(notices: tuple[tuple[str, str], ...]) -> list[Notice]:
    return [Notice(text, label) for text, label in notices]


def notice_spans(line: bytes, notices: list[Notice]) -> list[tuple[str, int, int, int, str]]:
    """Label, first word, number of words, errors and wording of each notice.

    Where notices overlap, the one with the most letters in agreement stands: a
    longer notice hides a shorter one within it, and a wording without errors
    hides its misspelt neighbours.
    """
    found = [(end - start - 5 * errors, start, end, errors, notice.label) for notice in notices for start, end, errors in notice.spans(line)]
    taken: list[tuple[int, int]] = []
    out = []
    for _, start, end, errors, label in sorted(found, key=lambda f: (-f[0], *f[1:])):
        if any(start + 1 < b and a + 1 < end for a, b in taken):
            continue
        taken.append((start, end))
        text = line[start:end].strip()
        # A match may begin within a word, which is then its first word.
        before = line.count(b" ", 0, start + (line[start : start + 1] == b" "))
        out.append((label, max(0, before - 1), text.count(b" ") + 1, errors, text.decode(errors="replace")))
    return sorted(out, key=lambda s: (s[1], s[0]))


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Finds ``phrases`` and, with a few errors, ``notices`` in whole texts of ``docs`` (doc_id, text).

    Returns per row doc_id, n_words, places (label and first word of each phrase
    found, in order) and notices (label, first_word, n_words, errors, wording).
    Words are runs of a-z, 0-9 and characters beyond ASCII, counted from 0. A null
    text counts as empty and has neither. Repeated rows are searched each; other
    columns are left out.
    """
    exact = [(f" {p} ".encode(), label) for p, label in phrases.items()]
    fuzzy = tuple(notices.items())
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int64()), ("wording", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = _compiled(fuzzy)
        for batch in batches:
            counts, where, spans = [], [], []
            for text in utf8(batch.column("text")):
                line = word_line(text)
                counts.append(line.count(b" ") - 1)
                hits = sorted((line.count(b" ", 0, at), label) for phrase, label in exact for at in places(line, phrase))
                where.append([{"label": label, "word": word} for word, label in hits])
                spans.append([dict(zip(span.names, s)) for s in notice_spans(line, compiled)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(where, pa.list_(place)), pa.array(spans, pa.list_(span))],
                ["doc_id", "n_words", "places", "notices"],
            )

    schema = keyed_schema(
        docs, "doc_id",
        "n_words long, places array<struct<label string, word long>>, "
        "notices array<struct<label string, first_word long, n_words long, errors long, wording string>>",
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)
