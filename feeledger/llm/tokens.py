"""Token ids of whole texts, with a cache of pieces that occur again and again."""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

#: White space as the tokenizers' own patterns see it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A text may be cut before the blank that leads a word and around the last white space of a run:
#: no token of a byte-level or word-end vocabulary spans such a place.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Texts without this are cut at every blank and line end, which is faster.
RUN_OF_SPACE = re.compile(r"[ \n](?:\s|\Z)|\0")

CACHED_PIECES = 400_000

_ENCODERS: dict[int, TextEncoder] = {}


def cut(text: str) -> list[str]:
    """Pieces that give the same ids one by one as the whole text."""
    if RUN_OF_SPACE.search(text):
        return PIECE.findall(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary, each distinct piece once.

    Special tokens are not added, and their strings in a text are ordinary text.  The cache keeps
    the first ``CACHED_PIECES`` distinct pieces, which hold nearly all frequent words.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        pieces = [cut(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, (array("I", e.ids).tobytes() for e in encoded), strict=True))
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        if len(self.known) > CACHED_PIECES:
            for piece in new:
                del self.known[piece]
        return out


def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for the JSON text of a vocabulary; it lives as long as the worker."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(vocabulary)
    return _ENCODERS[key]


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file on the driver, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
