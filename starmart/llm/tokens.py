"""Token ids of whole texts, with the work of the tokenizer done once per word.

A byte-level tokenizer never merges across the space or line break before a
word. Where single spaces and line breaks separate all words, the ids of a text
are those of its words in a row, and each worker keeps the ids of the words
that it has met. Any other text goes to the tokenizer as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
WORDS_KEPT = 700_000
#: Letters of the Latin script, of which a word with an optional space before it is never split.
LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha())
TAILS = ".,;:!?"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if it prints."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def load_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer, to be sent to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this worker process, with the words that earlier tasks have met."""
    return Encoder(definition)


class Encoder:
    """Encodes texts to little-endian 32-bit ids, without special tokens added."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.line_break = self._ids("\n")
        self.by_word = self.tokenizer.pre_tokenizer is not None and len(self.line_break) == 1
        self.characters = byte_characters()
        self.tails = {c: self._ids(c).tobytes() for c in TAILS}
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _pieces(self, text: str) -> list[str] | None:
        """Words, those after a line break with it in front; None if white space is not single."""
        if not self.by_word or text.split() != text.replace("\n", " ").split(" "):
            return None
        return ("\n" + text.replace("\n", " \n")).split(" ")

    def _word(self, word: str) -> bytes:
        """The ids of a word of Latin letters, with or without a space in front."""
        written = "".join(map(self.characters.__getitem__, word.encode()))
        return b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(written))

    def _learn(self, words: list[str]) -> None:
        rest, mark = [], self.line_break.tobytes()
        for word in words:
            tail = self.tails.get(word[-1:], b"")
            body = word[:-1] if tail else word
            first = body[:1] == "\n"
            if len(body) > first and LETTERS.issuperset(body[first:]):
                self.known[word] = (mark + self._word(body[1:]) if first else self._word(" " + body)) + tail
            else:
                rest.append(word)
        for at in range(0, len(rest), 500):
            part = rest[at : at + 500]
            ids = self._ids("\n".join(w[1:] if w[0] == "\n" else " " + w for w in part))
            cuts = np.flatnonzero(ids == self.line_break[0]).tolist()
            for word, begin, end in zip(part, [-1, *cuts], [*cuts, len(ids)], strict=True):
                own = ids[begin + 1 : end].tobytes()
                self.known[word] = mark + own if word[0] == "\n" else own

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, four for each id."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        new = set(chain.from_iterable(p for p in pieces if p is not None)).difference(self.known)
        self._learn(list(new))
        get = self.known.__getitem__
        return [self._ids(t).tobytes() if p is None else b"".join(map(get, p))[4:]
                for t, p in zip(texts, pieces)]
