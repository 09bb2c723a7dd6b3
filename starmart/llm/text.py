"""Words, hashes and shingles of many texts at once, as NumPy arrays.

The texts of an Arrow column already lie one after another in a single buffer.
These helpers find and hash all words of the buffer without a Python loop over
words. Hashes are sums of units times powers of an odd number modulo 2**64, so
the hash of any run of units follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_BASE = 0x9E3779B97F4A7C15
UNIT_BASE = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, dtype=np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.tables[0]):
            size = 1 << int(n - 1).bit_length()
            for k, base in enumerate(self.bases):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                self.tables[k] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1][:n]


BYTES, UNITS = Powers(BYTE_BASE), Powers(UNIT_BASE)


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` text bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Texts:
    """The words of a block of texts.

    ``data`` holds all bytes, ``bounds[i]:bounds[i + 1]`` those of text ``i``;
    ``starts`` and ``ends`` are the words, ``first[i]:first[i + 1]`` those of
    text ``i``. With ``by_line``, each line counts as a text of its own and
    ``owner`` and ``number`` give its text and its place there.
    """

    def __init__(self, column: pa.Array, by_line: bool = False):
        if column.null_count:
            column = pc.fill_null(column, b"")
        wide = pa.types.is_large_binary(column.type)
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
        offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        if by_line:
            self._cut_lines()
        self.n = len(self.bounds) - 1
        self._find_words()

    def _cut_lines(self) -> None:
        texts = self.bounds
        breaks = np.flatnonzero(self.data == 10) + 1
        starts = np.concatenate([texts[:-1], breaks])
        owner = np.concatenate([
            np.arange(len(texts) - 1), np.searchsorted(texts, breaks - 1, side="right") - 1])
        order = np.lexsort((starts, owner))
        self.owner = owner[order]
        self.bounds = np.append(starts[order], texts[-1])
        self.number = np.arange(len(order)) - np.searchsorted(self.owner, self.owner)

    def _find_words(self) -> None:
        size = len(self.data)
        space = np.ones(size + 2, dtype=bool)
        space[1:-1] = SPACE[self.data]
        inside = ~space[1:-1]
        before, after = space[:-2].copy(), space[2:].copy()
        before[self.bounds[self.bounds < size]] = True
        after[self.bounds[self.bounds > 0] - 1] = True
        self.starts = np.flatnonzero(inside & before)
        self.ends = np.flatnonzero(inside & after) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word."""
        data = LOWER[self.data] if lower else self.data
        out = np.empty(len(self.starts), dtype=np.uint64)
        at, piece = 0, 1 << 18
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + piece, side="right")))
            part = data[begin : self.ends[to - 1]]
            up, down = BYTES.upto(len(part))
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
            starts, ends = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (total[ends] - total[starts]) * down[starts]
            at = to
        return mix(out)

    def shingles(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and their bounds by text."""
        n = np.maximum(self.counts - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(n)])
        if not bounds[-1]:
            return np.zeros(0, dtype=np.uint64), bounds
        every = np.zeros(len(words) - size + 1, dtype=np.uint64)
        weights, _ = UNITS.upto(size)
        for k in range(size):
            every += words[k : len(words) - size + 1 + k] * weights[k]
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], n)
        return mix(every[at]), bounds


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
