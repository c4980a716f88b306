from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfeed.llm.languages import SWITCH, LanguageModel, label_languages, learn_languages
from tallyfeed.llm.notices import NOTICES, PHRASES, Notice, find_notices, word_line

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_phrases_equal_a_walk_over_the_words(spark, odd_rows):
    texts = [r[1] for r in odd_rows] + ["CC BY cc by-cc_by", "xcc by, cc byx", "(General) PUBLIC license; general public licenses", "all rights reserved all rights"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_notices(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = words_of(texts[r.doc_id])
        want = []
        for phrase, label in PHRASES.items():
            parts = phrase.split()
            want += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
        assert r.n_words == len(words) and [(p.word, p.label) for p in r.places] == sorted(want)


def test_misspelt_notices(spark):
    texts = {
        1: "Code dedicated to the publik domain, by us",
        2: "Licensed under the Apache  License, version 2",
        3: "Redistribution and use in sourse and binry forms are permitted",
        4: "licensed under CC BY ND here",
        5: "GNU Lesser General Public License",
        6: "the general was dedicated to public works; a licence to print money under the main domain",
        7: "permission is hereby granted, free of charge permission is hereby grantd free of charge",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.first_word, n.errors) for n in r.notices] for r in find_notices(frame).collect()}
    assert got == {
        1: [("public-domain", 1, 1)], 2: [("apache", 0, 0)], 3: [("bsd", 0, 2)], 4: [("cc-by-nd", 0, 0)],
        5: [("lgpl", 0, 0)], 6: [], 7: [("mit", 0, 0), ("mit", 7, 1)],
    }


def test_swapped_letters_in_short_notices(spark):
    """The texts are misspelt for the test."""
    texts = {
        1: "(c) us, all rigths reserved", 2: "lal rights reserved", 3: "no rights resevred", 4: "the Mozilla Pubilc License",
        5: "Eclipse Public Licesne 2", 6: "under the General Public Licence", 7: "GNU General Public Licence",
        8: "a list of rights reserved to them", 9: "legal rights reserved by law", 10: "licensed under cc by as",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in find_notices(frame).collect()}
    assert got == {1: ["reserved"], 2: ["reserved"], 3: ["cc0"], 4: ["mpl"], 5: ["epl"], 6: ["gpl"], 7: ["gpl"], 8: [], 9: [], 10: []}


#: Made-up languages: words are drawn from these syllables.
SYLLABLES = {"aa": "ka lo mi ten ur".split(), "bb": "scho üb ei nd ten".split(), "cc": "ба ко ми тен ур".split()}


def text_in(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    rows = [(k, text_in(rng, lang, 30), lang, "x") for k, lang in enumerate(langs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string")
    model = learn_languages(frame.where("doc_id < 150"))
    rows = label_languages(frame.drop("lang"), model).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 297
    assert all(0 <= r.score <= 1 for r in rows)

    odd = [(0, None), (1, ""), (2, "123 -- !!"), (3, text_in(rng, "aa", 20) + " " + text_in(rng, "cc", 50)), (4, text_in(rng, "bb", 20_000)), (4, "漢字")]
    got = sorted(label_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect(), key=lambda r: (r.doc_id, r.lang_pred))
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and all(r.score == 0 and r.spans == [] for r in got[:3])
    assert [(s.lang, s.first_word, s.n_words) for s in got[3].spans] == [("aa", 0, 20), ("cc", 20, 50)]
    assert len(got) == 6 and "bb" in (got[4].lang_pred, got[5].lang_pred)


def test_labels_do_not_depend_on_the_words_remembered():
    counts = [(lang, k, 1 + (k * place) % 7) for place, lang in enumerate("abc", 1) for k in range(40)]
    rng = random.Random(8)
    texts = [text_in(rng, rng.choice(["aa", "bb", "cc"]), rng.randint(0, 30)) for _ in range(60)] + [None, "", "12 -"]
    whole, forgetful = LanguageModel(counts), LanguageModel(counts, keep=5)
    want = [whole.label(words) for words in whole.read(texts)]
    assert [forgetful.label(words) for text in texts for words in forgetful.read([text])] == want
    assert len(whole.letters) == len(whole.place) == len({w for t in texts for w in re.findall("[^\\W\\d_]+", (t or "").lower())})


def test_path_is_the_best_of_all_paths():
    model = LanguageModel([(lang, k, 1) for k, lang in enumerate("abc")])
    rng = np.random.default_rng(4)
    for n in range(400):
        scores = rng.normal(size=(rng.integers(1, 7), 3)) * rng.choice([2, 10, 30])
        if n % 2:
            # Two halves in different languages, with a third that is never far behind.
            scores = np.where(np.arange(len(scores))[:, None] * 2 < len(scores), [5, -5, 0], [-5, 5, 0]) + scores / 20
        worth = lambda path: scores[np.arange(len(path)), path].sum() - SWITCH * np.count_nonzero(np.diff(path))
        best = max(worth(np.array(p)) for p in itertools.product(range(3), repeat=len(scores)))
        assert worth(model.path(scores)) == pytest.approx(best)


def test_seeds_find_what_whole_patterns_find():
    """The misspellings are made for the test. Every notice is also searched as a whole pattern at every place."""
    rng = random.Random(12)
    notices = [Notice(text, label) for text, label in NOTICES.items()]
    for _ in range(300):
        notice = rng.choice(notices)
        letters = list(notice.line.decode().strip())
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choices("aeinrst", k=rng.randint(0, 1))
        line = word_line(f"some {''.join(letters)} words".encode())
        seeded = any(True for _ in notice.spans(line))
        whole = [m for at in range(len(line)) if (m := notice.pattern.match(line, at)) and (sum(m.fuzzy_counts) < 2 or m.group().startswith(notice.firsts))]
        assert seeded == bool(whole), line


def test_without_labels_or_rows(spark, no_docs, odd_docs):
    nothing = learn_languages(no_docs)
    assert {r.lang_pred for r in label_languages(odd_docs, nothing).collect()} == {"und"}
    assert learn_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))).languages == []
    assert label_languages(no_docs, nothing).count() == 0 and find_notices(no_docs).count() == 0
