from __future__ import annotations

import random

import pytest

#: Made up for the tests: texts that are empty, odd, very long, repeated or hold special strings.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "a b", "A  B", "a b", "don't I'll we've THEY'RE x'r x're", "naïve façade — “quoted” … ½",
    "Ünïcödé ÄÖÜ ß İstanbul ΣΑΣ ς K", "日本語のテキスト 漢字 かな", "Привет мир", " nbsp em　wide​zero", "é combining ́x",
    "<|endoftext|> inside <|startoftext|>text <|ENDOFTEXT|> x<|endoftext|>y", "tabs\tand\x0bfeeds\x0cand\x1cseparators\x85next", "x" * 3000, "1234567890 " * 40,
    "  leading and trailing  ", "\r\n\r\nlines\r\n", "emoji 👩‍👩‍👧 🇫🇷 👍🏽", "\x00nul\x00", "all rights reserved ALL RIGHTS RESERVED",
]


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeno tion the ér".split() + list("abcdeiou"), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows (doc_id, text, lang, source) with odd texts, copies, a very long text and repeated rows."""
    rng = random.Random(5)
    texts = ODD_TEXTS + [made_up_text(rng, rng.choice([3, 40, 300])) for _ in range(60)]
    texts += [t for t in texts[30:45]] + [t.upper() for t in texts[40:50]] + [made_up_text(rng, 30_000)]
    rows = [(k * 3, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "", None])) for k, t in enumerate(texts)]
    return rows + rows[40:44]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """These rows with further columns whose names operators also use."""
    frame = spark.createDataFrame([(*r, 1, "x") for r in odd_rows], "doc_id long, text string, lang string, source string, row int, size string")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
