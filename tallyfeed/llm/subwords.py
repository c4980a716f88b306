"""Token ids of whole texts, each distinct word tokenized once per Python worker.

Corpora repeat their words, and the tokenizer file used here drops white space
and never joins characters across it. So the ids of a text are those of its
white-space-free pieces in a row, and a cache of pieces saves most of the work.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

WORD_TOKENIZER = "word_bpe_49k.json"
#: Printable ASCII and Latin letters: characters that the tokenizer leaves as they are, once lower-cased.
LATIN = re.compile("[\x21-\x7eß-öø-ɏ]+")
#: How the tokenizer splits these before it merges.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of bytes: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def tokenizer_file(folder: str | None, name: str) -> str:
    """The file in ``folder``, or in the folder that TOKENIZER_DIR names in this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceIds(dict):
    """From a piece in UTF-8 to its ids, as little-endian unsigned 32-bit integers.

    ``limit`` bounds the pieces kept, not those answered: a full cache starts anew.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        self.limit = limit

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        text = piece.decode()
        if LATIN.fullmatch(text) and "<|" not in text and text == text.lower():
            parts = PARTS.findall(text)
            if not text.isascii():
                parts = [p.encode().decode("latin-1").translate(self.letters) for p in parts]
            ids = [t.id for part in parts for t in self.merge(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        out = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def text(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        # The tokenizer lower-cases too, but knows its special strings by case.
        pieces = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def piece_ids(folder: str | None) -> PieceIds:
    """This process's cache."""
    return PieceIds(tokenizer_file(folder, WORD_TOKENIZER))
