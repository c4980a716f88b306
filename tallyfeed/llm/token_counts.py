"""Exact token counts of texts and of all their prefixes.

The tokenizer splits a text into pieces and merges bytes within each. Of the
tokens that end at some byte of a piece, exactly one can follow the last token
of what stands before it without the tokenizer merging across the seam. So one
pass from left to right finds the last token, and with it the token count, of
every prefix of a piece. These tables, kept per distinct piece, answer how many
tokens a text has, and where it must be cut to keep to a budget, without
tokenizing any cut text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyfeed.llm.frames import keyed_schema
from tallyfeed.llm.subwords import byte_letters, tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: How the tokenizer splits a text, as published with its vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTIONS = ("'re", "'ve", "'ll")


class Seams(dict):
    """Whether the tokenizer leaves two tokens as they are when they meet; -1 as the first: none before it."""

    def __init__(self, merge, letters: dict[int, str]):
        super().__init__()
        self.merge, self.letters = merge, letters

    def __missing__(self, pair: tuple[int, int]) -> bool:
        tokens = [t for t in pair if t >= 0]
        kept = self[pair] = [t.id for t in self.merge("".join(self.letters[t] for t in tokens))] == tokens
        return kept


class PrefixCounts(dict):
    """From a piece to its number of tokens; ``table`` has the number at every prefix.

    ``limit`` bounds the pieces kept, not those answered: a full cache starts anew.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        special = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
        back = {c: b for b, c in enumerate(byte_letters())}
        words = {k: w for w, k in tokenizer.get_vocab(with_added_tokens=False).items() if w not in special}
        self.ids = {bytes(back[c] for c in w): k for k, w in words.items()}
        self.longest = max(map(len, self.ids))
        self.seams = Seams(tokenizer.model.tokenize, words)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.hints = tuple(special)
        self.limit = limit

    def table(self, piece: str) -> list[int]:
        """The number of tokens of each prefix of a piece, by its bytes from 0."""
        text = piece.encode()
        ids, seams = self.ids, self.seams
        last, count = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(text[start:end])
                if token is not None and seams[last[start], token]:
                    last[end], count[end] = token, count[start] + 1
                    break
        if piece in CONTRACTIONS:  # cut short, these are an apostrophe and a letter
            count[2] = 2
        return count

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        out = self[piece] = self.table(piece)[-1]
        return out

    def spans(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text between special strings, and these (True)."""
        at = 0
        if self.special and any(h in text for h in self.hints):
            for m in self.special.finditer(text):
                yield False, text[at : m.start()]
                yield True, m.group()
                at = m.end()
        yield False, text[at:]

    def total(self, text: str) -> int:
        return sum(1 if special else sum(map(self.__getitem__, PIECES.findall(part))) for special, part in self.spans(text))

    def fitting(self, text: str, budget: int) -> int:
        """The most characters from the start of the text that make ``budget`` tokens or fewer."""
        count = at = 0
        for special, part in self.spans(text):
            for piece in [part] if special else PIECES.findall(part):
                more = 1 if special else self[piece]
                if count + more > budget:
                    if special:
                        return at
                    table, size, best = self.table(piece), 0, 0
                    for k, c in enumerate(piece, 1):
                        size += len(c.encode())
                        # A space cut off from its word would join white space before it.
                        if count + table[size] <= budget and not piece[:k].isspace():
                            best = k
                    return at + best
                count, at = count + more, at + len(piece)
        return at


@lru_cache(maxsize=2)
def prefix_counts(folder: str | None) -> PrefixCounts:
    """This process's tables."""
    return PrefixCounts(tokenizer_file(folder, BYTE_TOKENIZER))


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, budget: int = 1024) -> DataFrame:
    """Counts the tokens of every whole text of ``docs`` (doc_id, text).

    Returns per row doc_id, n_bytes, n_tokens, over_limit (more than ``budget``
    tokens) and fit_chars, the characters that can be kept within the budget. A
    null text counts as empty. Repeated rows are counted each; other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(tokenizer_dir)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n = np.array([counts.total(t) for t in texts], "i8")
            fit = [len(t) if k <= budget else counts.fitting(t, budget) for t, k in zip(texts, n)]
            size = np.array([len(t.encode()) for t in texts], "i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(n), pa.array(n > budget), pa.array(fit, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"],
            )

    schema = keyed_schema(docs, "doc_id", "n_bytes long, n_tokens long, over_limit boolean, fit_chars long")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
