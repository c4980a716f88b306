"""Finds personal data in texts by looking around anchors.

One automaton finds all anchors in a text at once: at-signs, plus signs, digits,
the ``://`` of addresses, and words that announce an account. Around each anchor a
small parser looks for the bounds of what may stand there and checks it. Nothing is
read twice by the same parser, so the time grows with the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfeed.llm.frames import keyed_schema

#: What is found, in the order of spans that begin at the same character.
KINDS = ("email", "ip", "card", "phone", "account", "login")
#: Words that announce an account or a document of a person.
CUES = (
    "account", "acct", "iban", "konto", "kontonummer", "compte", "cuenta", "customer", "member", "passport", "ssn", "social security",
    "tax id", "driver license", "insurance",
)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?:[ -]?(?:no|nr|num|number|id)\b\.?)? ?[:#=]? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b|[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?![0-9A-Za-z]))", re.I)
LOGIN = re.compile(r"[^\s/?#@:]{1,200}(?::[^\s/?#@]{0,200})?@[A-Za-z0-9.-]*[A-Za-z0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,19}\Z")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Every anchor with the name of its parser and its length."""
    automaton = ahocorasick.Automaton()
    for text, parser in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(text, (parser, len(text)))
    for cue in CUES:
        for text in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(text, ("account", len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_byte(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def is_account(number: str) -> bool:
    """Numbers that look like an IBAN must have its check digits."""
    plain = number.replace(" ", "").upper()
    if not re.match(r"[A-Z]{2}[0-9]{2}.{11}", plain):
        return True
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all personal data in a text, by start, then kind."""
    found: list[tuple[int, int, int]] = []
    # Where the next span of each kind may begin: spans of one kind do not overlap.
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, good: bool) -> None:
        free[kind] = end
        if good:
            found.append((start, KINDS.index(kind), end))

    for last, (parser, length) in anchors().iter(text):
        at = last - length + 1
        if parser == "digit":
            if at >= free["card"]:
                m = CARD.match(text, at)
                if m:
                    digits = m.group().replace(" ", "").replace("-", "") if m.end() - at < 40 else ""
                    take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
            if at >= free["ip"] and (at == free["ip"] or not "0" <= text[at - 1] <= "9"):
                m = IP.match(text, at)
                if m:
                    take("ip", at, m.end(), all(map(is_byte, m.groups())))
        elif parser == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at + 1) if start < at else None
            if m:
                take("email", start, m.end(), True)
        elif parser == "phone":
            m = PHONE.match(text, at) if at >= free["phone"] else None
            if m:
                take("phone", at, m.end(), 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15)
        elif parser == "account":
            inside = at and text[at - 1].isalnum()
            m = NUMBER.match(text, last + 1) if at >= free["account"] and not inside else None
            if m and is_account(m.group(1)):
                take("account", m.start(1), m.end(), True)
        else:
            scheme = SCHEME.search(text, max(free["login"], at - 20), at)
            m = LOGIN.match(text, last + 1) if scheme else None
            if m:
                take("login", scheme.start(), m.end(), True)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Finds personal data in every whole text of ``docs`` (doc_id, text).

    Returns per row doc_id and spans (kind, start, end; in characters, end exclusive),
    sorted by start, then kind. Spans of one kind do not overlap, those of different
    kinds may. A null or empty text has none. Repeated rows are searched each; other
    columns are left out.

    Kinds: email; ip (four numbers up to 255); card (14 to 19 digits with a valid check
    digit); phone (a plus sign and 10 to 15 digits); account (a number of 6 digits or more
    behind a word that announces it, or an IBAN); login (an address with a user name).
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(span.names, s)) for s in personal_spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    schema = keyed_schema(docs, "doc_id", "spans array<struct<kind string, start long, end long>>")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
