from __future__ import annotations

import random
import re

from tallyfeed.llm import jobs
from tallyfeed.llm.personal_data import find_personal_data, luhn, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_pattern(text: str) -> list[tuple[int, int, str, int]]:
    """The spans of the four plain kinds by one search of each pattern over the whole text."""
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(kind, m.group())]
    return sorted(found)


def plain(text: str) -> list[tuple[int, int, str, int]]:
    return [(a, list(PATTERNS).index(kind), kind, b) for kind, a, b in personal_spans(text) if kind in PATTERNS]


def test_anchors_find_what_the_patterns_find():
    """All numbers and addresses are made up."""
    rng = random.Random(9)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "Z9", "1", "255", "256", "0", "4111111111111111", "4111 1111-1111 1111", "x.y", "é", "%", "\n", "12.7.0.1", "+1 (555) 010-9999", "a@b.c"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert plain(text) == by_pattern(text), text


def test_accounts_and_logins():
    """All numbers and names are made up."""
    texts = {
        "My account no. 12-3456-78 is closed": [("account", 15, 25)],
        "IBAN: DE89 3704 0044 0532 0130 00, thanks": [("account", 6, 33)],
        "IBAN DE88 3704 0044 0532 0130 00": [],
        "see https://jane:secret@example/x and http://example.com/@jane": [("login", 4, 31)],
        "accounting 1234567, an account of 1234567 things, account 12": [],
    }
    for text, want in texts.items():
        assert [s for s in personal_spans(text) if s[0] in ("account", "login")] == want, text


def test_every_column_of_the_job(spark, odd_rows, scratch_dir):
    extra = ["write to a.b@mail.example.com, +44 20 7946 0958", "10.0.0.1 and 4111111111111111", "@" * 5000, "1" * 50_000, "1." * 9000, "a" * 50_000]
    rows = [(r[0], r[1], 1) for r in odd_rows] + [(9000 + k, t, 2) for k, t in enumerate(extra)]
    spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.personal_data_spans(spark, scratch_dir).collect()
    want = []
    for doc, text, _ in rows:
        base = [f"{kind}:{a}:{b}" for a, _, kind, b in by_pattern(text or "")]
        want.append((doc, *(sum(s.startswith(kind) for s in base) for kind in PATTERNS), ",".join(base)))
    from hashlib import sha256

    assert sorted(tuple(r)[:6] for r in got) == sorted((*w[:5], sha256(w[5].encode()).hexdigest()) for w in want)
    assert sorted((r.doc_id, r.spans) for r in got) == sorted((w[0], w[5]) for w in want)


def test_check_digits_and_empty_table(no_docs):
    assert luhn("79927398713") and not luhn("79927398710")
    assert find_personal_data(no_docs).count() == 0
