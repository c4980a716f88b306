from __future__ import annotations

import os
import struct
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyfeed.llm.packing import pack_documents, windows
from tallyfeed.llm.token_counts import count_tokens, prefix_counts


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_tokenizer(odd_docs, odd_rows, byte_tokenizer):
    got = sorted(tuple(r)[:4] for r in count_tokens(odd_docs).collect())
    want = []
    for doc, text, *_ in odd_rows:
        n = len(byte_tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((doc, len((text or "").encode()), n, n > 1024))
    assert got == sorted(want)


def test_every_prefix_of_a_piece_has_its_own_count(byte_tokenizer):
    counts = prefix_counts(None)
    for piece in (" internationalisation", "thonheth", " 2025", "!!!???...", " 漢字", "'re", "x" * 70):
        table = counts.table(piece)
        for k in range(1, len(piece) + 1):
            assert table[len(piece[:k].encode())] == len(byte_tokenizer.encode(piece[:k], add_special_tokens=False).ids), piece[:k]


def test_texts_cut_to_a_budget_keep_to_it(odd_rows, byte_tokenizer):
    counts = prefix_counts(None)
    for _, text, *_ in odd_rows:
        for budget in (0, 1, 7, 100):
            end = counts.fitting(text or "", budget)
            assert len(byte_tokenizer.encode((text or "")[:end], add_special_tokens=False).ids) <= budget
            assert end or budget < 7 or not (text or "").strip()


def test_packing_keeps_every_token_once(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = defaultdict(list)
    for doc, text, *_ in odd_rows:
        want[doc].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, size=512, open_windows=4).collect():
        ids = list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids))
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id][0])
        pieces[r.doc_id].append((r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, copies in want.items():
        got = np.zeros(len(copies[0]), int)
        for start, ids in pieces[doc]:
            assert copies[0][start : start + len(ids)] == ids
            got[start : start + len(ids)] += 1
        assert (got == len(copies)).all()
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 512


def test_windows_stay_bounded_and_leave_one_with_room():
    docs = [(k, b"\1\0\0\0" * (k * 37 % 90 + 1)) for k in range(500)]
    sizes = [sum(len(ids) // 4 for _, _, ids, _ in w) for w in windows(docs, 64, 8)]
    assert sum(sizes) == sum(len(ids) // 4 for _, ids in docs)
    assert max(sizes) <= 64 and sum(64 - s for s in sizes) < 0.03 * sum(sizes)


def test_empty_tables(no_docs):
    assert count_tokens(no_docs).count() == 0 and pack_documents(no_docs).count() == 0
