"""Fill-in-the-middle texts: cut a document at two unit boundaries and reorder its parts.

A unit is a word with the blanks before it; blanks that end a text are a unit of
their own. Characters fall into four classes, kept in a wavelet matrix for a whole
block of texts. Its rank queries count the units in any stretch, and bisection on
the ranks finds the character where a given number of units ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.frames import read_table
from starmart.llm.text import SPACE, Texts, blocks

MARKS = "<[PSM]>"
#: Classes of characters: a blank after a blank, a blank after a word, a word's first character, its others.
BLANK, WORD_END, WORD_START, INSIDE = range(4)


class WaveletMatrix:
    """A sequence of 2-bit symbols that counts any symbol before any position.

    Each level holds one bit of every symbol, 64 to a word, with the number of
    set bits before each word; the next level has the zeros first, then the ones.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (symbols >> bit) & 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of the positions ``at``."""
        begin, end = np.zeros_like(at), at
        for bit, (words, before, zeros) in zip((1, 0), self.levels):
            ones = [before[p >> 6] + np.bitwise_count(
                words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1))) for p in (begin, end)]
            begin, end = ((zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1
                          else (begin - ones[0], end - ones[1]))
        return end - begin

    def select(self, symbol: int, count: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where ``symbol`` stands for the ``count``-th time from ``begin`` on; ``end`` if not before it."""
        wanted = self.rank(symbol, begin) + count
        low, high = begin.copy(), end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.rank(symbol, middle + open_) >= wanted
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low


def character_classes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character (not byte) of the texts, and their bounds in characters."""
    first = (texts.data & 0xC0) != 0x80
    bounds = np.concatenate([[0], np.cumsum(first)])[texts.bounds]
    blank = SPACE[texts.data[first]]
    after_blank = np.ones(len(blank), dtype=bool)
    after_blank[1:] = blank[:-1]
    after_blank[bounds[bounds < len(blank)]] = True
    return np.where(blank, np.where(after_blank, BLANK, WORD_END),
                    np.where(after_blank, WORD_START, INSIDE)).astype(np.uint8), bounds


def cut_texts(column: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of units of each text, and the characters before its two cuts.

    A text of n units is cut after the smaller and the larger of ``one % (n + 1)``
    and ``two % (n + 1)`` units.
    """
    classes, bounds = character_classes(Texts(column))
    matrix = WaveletMatrix(classes)
    begin, end = bounds[:-1], bounds[1:]
    last = classes[np.maximum(end - 1, 0)] if len(classes) else np.zeros(len(end), dtype=np.uint8)
    n = matrix.rank(WORD_START, end) - matrix.rank(WORD_START, begin)
    n += (end > begin) & ((last == BLANK) | (last == WORD_END))
    one, two = one % (n + 1), two % (n + 1)
    cuts = [np.where(k == 0, begin, matrix.select(WORD_END, k, begin, end)) - begin
            for k in (np.minimum(one, two), np.maximum(one, two))]
    return n, *cuts


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([text, one, two], ["text", "one", "two"])
    found = [cut_texts(b.column("text"), b.column("one").to_numpy(), b.column("two").to_numpy()) for b in blocks([batch])]
    parts = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(x) for x in parts], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``percent`` % of the texts are cut, ``suffix_first`` % of these to the form
    'spm' (``<S>`` suffix ``<P>`` prefix ``<M>`` middle), the others to 'psm'
    (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). The rest stays 'plain', as do
    empty texts and those that contain one of the marks, so that every output can
    be turned back. ``n`` is the number of units of the text.

    All choices follow from ``seed`` and ``doc_id``: rows that share an id, or have
    none, get the same draws. A null text counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (draw[2] % 100 >= percent)
    rows = rows.select(
        "doc_id", "text", _cuts(F.col("text").cast("binary"), draw[0], draw[1]).alias("cut"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    cut = F.col("form") != "plain"
    output = F.when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
    output = output.when(cut, F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.otherwise(F.col("text")).alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(F.col(output), MARKS, -1)
    return F.when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).when(
        F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.col(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with the digests of its output and of the text turned back."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"))
