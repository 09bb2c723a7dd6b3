"""Counts that describe a text: words, symbols, letter cases and repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.frames import texts
from starmart.llm.text import LOWER, SPACE, Texts, blocks, mix

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_lines", "n_upper", "n_digits", "n_punctuation", "n_long_words"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.arange(256) != LOWER
DIGITS = np.isin(np.arange(256), list(b"0123456789"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
CHARACTERS = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _count(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(table[data]), bounds))


def repeated_words(block: Texts, words: np.ndarray, size: int = 3) -> np.ndarray:
    """By text, the words that lie in a run of ``size`` words found twice or more there."""
    hashes, bounds = block.shingles(words, size)
    owner = np.repeat(np.arange(block.n), np.diff(bounds))
    keys = hashes + mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    twice = np.union1d(order[same], order[same + 1])
    at = twice + (block.first[:-1] - bounds[:-1])[owner[twice]]
    covered = np.zeros(len(words) + 1, dtype=bool)
    for k in range(size):
        covered[at + k] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), block.first))


def distinct_words(block: Texts, words: np.ndarray) -> np.ndarray:
    """By text, its different words."""
    owner = np.repeat(np.arange(block.n), block.counts)
    _, first = np.unique(words + mix(owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=block.n)


def lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    found = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(found), len(found) - len(set(found))


def describe(column: pa.Array) -> dict[str, np.ndarray]:
    """Every count of ``COUNTS`` for each text of a column."""
    block = Texts(column)
    words = block.word_hashes()
    by_line = np.array([lines(x.as_py() or b"") for x in column]).reshape(-1, 2)
    long_words = np.concatenate([[0], np.cumsum(block.ends - block.starts > 20)])
    return {
        "n_words": block.counts,
        "word_chars": _count(CHARACTERS, block.data, block.bounds),
        "n_symbols": _count(SYMBOLS, block.data, block.bounds),
        "n_dup_lines": by_line[:, 1],
        "n_repeat_words": repeated_words(block, words),
        "n_distinct_words": distinct_words(block, words),
        "n_lines": by_line[:, 0],
        "n_upper": _count(UPPER, block.data, block.bounds),
        "n_digits": _count(DIGITS, block.data, block.bounds),
        "n_punctuation": _count(PUNCTUATION, block.data, block.bounds),
        "n_long_words": np.diff(long_words[block.first]),
    }


def text_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """The key columns and the counts of every whole text; all zero for a null or empty one."""
    chosen = texts(docs, *keys)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = describe(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                [*keys, *COUNTS])

    columns = [*(chosen.schema[k] for k in keys), *(StructField(c, LongType()) for c in COUNTS)]
    return chosen.mapInArrow(apply, StructType(columns))
