"""Repeated lines, exact or with one word changed, of which the earliest stays.

Two lines within one edit (a word replaced, added or left out) have a variant
in common when each may leave out one word. Joining these variants by hash
finds all near pairs without comparing lines. Most lines are near no other, so
variants are only made of lines that share their first or second half with a
different line, as any two lines within one edit do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged, texts
from starmart.llm.text import UNITS, Texts, blocks, mix

#: One edit leaves four fifths of a line of five words; shorter lines must be equal.
LEAST_WORDS = 5
WHOLE = -1


class LineHashes:
    """Hashes of any run of words in the lines of a block, from prefix sums."""

    def __init__(self, block: Texts):
        words = block.word_hashes()
        self.up, self.down = UNITS.upto(len(words) + 2)
        self.sums = []
        for values in (words, mix(words + np.uint64(1))):
            total = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(values * self.up[: len(words)], out=total[1:])
            self.sums.append(total)

    def run(self, begin: np.ndarray, end: np.ndarray, k: int = 0) -> np.ndarray:
        """The hash of the words from ``begin`` up to ``end``; ``k`` picks one of two functions."""
        return (self.sums[k][end] - self.sums[k][begin]) * self.down[begin]

    def without(self, begin: np.ndarray, end: np.ndarray, skip: np.ndarray, k: int) -> np.ndarray:
        """The same with the word ``skip`` left out."""
        after = (self.sums[k][end] - self.sums[k][skip + 1]) * self.down[1]
        return (self.sums[k][skip] - self.sums[k][begin] + after) * self.down[begin]


def _with_row(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text: fully equal rows count as one."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def line_hashes(docs: DataFrame) -> DataFrame:
    """Each line that holds a word: its hash ``a, b``, place, and keys of its halves."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Texts(batch.column("text"), by_line=True)
            hashes = LineHashes(block)
            own = np.flatnonzero(block.counts)
            begin, end = block.first[own], block.first[own + 1]
            keys = []
            for shorter in (0, 1):  # the words of the shorter line of a pair
                n = end - begin - shorter
                for half, (x, y) in enumerate(((begin, begin + n // 2), (end - n + n // 2, end))):
                    salt = mix((2 * n + half).astype(np.uint64))
                    keys.append(mix(hashes.run(x, np.maximum(x, y)) + salt).view(np.int64))
            long = end - begin >= LEAST_WORDS
            sizes = np.where(long, 4, 0)
            halves = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.stack(keys, 1)[long].ravel()))
            owner = pa.array(block.owner[own])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(mix(hashes.run(begin, end, k)).view(np.int64)) for k in (0, 1)),
                 batch.column("doc_id").take(owner), batch.column("row").take(owner),
                 pa.array(block.number[own], pa.int32()), halves],
                ["a", "b", "doc_id", "row", "line", "halves"])

    return texts(_with_row(docs), "doc_id", "row").mapInArrow(
        apply, f"a long, b long, doc_id {kind}, row long, line int, halves array<long>")


def line_variants(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The variants ``v, w`` of chosen lines, with the word left out (``WHOLE``: none)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    by_row = chosen.groupBy("doc_id", "row").agg(F.collect_set("line").alias("lines"))
    by_row = by_row.withColumnRenamed("doc_id", "of_doc").withColumnRenamed("row", "of_row")
    rows = texts(_with_row(docs), "doc_id", "row")
    rows = rows.join(by_row, rows.doc_id.eqNullSafe(by_row.of_doc) & (rows.row == by_row.of_row))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Texts(batch.column("text"), by_line=True)
            hashes = LineHashes(block)
            row_start = np.searchsorted(block.owner, np.arange(batch.num_rows))
            lists = batch.column("lines")
            line_of = lists.flatten().to_numpy() + np.repeat(row_start, lists.value_lengths().to_numpy())
            n = block.counts[line_of] + 1
            line = np.repeat(line_of, n)
            skip = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n) + WHOLE
            begin, end = block.first[line], block.first[line + 1]
            whole = skip == WHOLE
            found = [np.where(whole, hashes.run(begin, end, k),
                              hashes.without(begin, end, begin + np.maximum(skip, 0), k)) for k in (0, 1)]
            place = [mix(hashes.run(begin, end, k)).view(np.int64) for k in (0, 1)]
            owner = pa.array(block.owner[line])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in found), pa.array(skip, pa.int32()), *map(pa.array, place),
                 batch.column("doc_id").take(owner), batch.column("row").take(owner),
                 pa.array(block.number[line], pa.int32())],
                ["v", "w", "skip", "a", "b", "doc_id", "row", "line"])

    return rows.select("doc_id", "row", "text", "lines").mapInArrow(
        apply, f"v long, w long, skip int, a long, b long, doc_id {kind}, row long, line int")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, with the line that stands for it.

    Returns ``doc_id``, ``row`` (a hash of id and text), ``line`` (from 0),
    ``kept_doc_id``, ``kept_line`` and ``distance``, the words changed (0 or 1).
    Lines are equal if their words are; lines without words are never repeats.
    Earlier means a smaller ``doc_id`` (null first), then a smaller row and
    line. A line of five words or more also repeats an earlier line of five words
    or more within one edit, even where that one repeats another itself.
    """
    lines = staged(line_hashes(docs), "lines")
    place = F.struct("doc_id", "row", "line")
    halves = lines.select("a", "b", "doc_id", "row", "line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low <> high")
    near = halves.join(shared.select("half"), "half", "left_semi").groupBy("a", "b").agg(F.min(place).alias("first"))
    variants = staged(line_variants(docs, near.select("first.*")), "line-variants")

    # Lines are one edit apart if both left out the same word, or one of them none.
    same = variants.groupBy("v", "w", "skip").agg(F.min(place).alias("same"), F.count(F.lit(1)).alias("n"))
    every = same.groupBy("v", "w").agg(
        F.min("same").alias("any"), F.min(F.when(F.col("skip") == WHOLE, F.col("same"))).alias("whole"),
        F.sum("n").alias("n")).where("n > 1")
    earliest = same.drop("n").join(every.drop("n"), ["v", "w"]).select(
        "v", "w", "skip",
        F.when(F.col("skip") == WHOLE, F.col("any")).otherwise(F.least("same", "whole")).alias("kept"))
    edited = variants.join(earliest, ["v", "w", "skip"]).where(F.col("kept") < place)
    edited = edited.groupBy("a", "b").agg(F.min("kept").alias("kept")).withColumn("distance", F.lit(1))
    equal = lines.groupBy("a", "b").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = equal.select("a", "b", "kept", F.lit(0).alias("distance")).union(edited)
    known = known.groupBy("a", "b").agg(F.min(F.struct("kept", "distance")).alias("of"))
    return lines.drop("halves").join(known, ["a", "b"]).where(F.col("of.kept") < place).select(
        "doc_id", "row", "line", F.col("of.kept.doc_id").alias("kept_doc_id"),
        F.col("of.kept.line").alias("kept_line"), F.col("of.distance").alias("distance"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; all rows stay, with all their columns.

    A text of which every line repeats becomes empty. ``n_chars``, where
    present, follows the text.
    """
    gone = repeated_lines(docs).groupBy("doc_id", "row").agg(F.collect_set("line").alias("lines"))
    gone = gone.select(F.struct("doc_id", "row").alias("of"), "lines")
    rows = docs.select(F.struct("*").alias("all"), F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row")).alias("key"))
    rows = rows.join(gone, rows.key.eqNullSafe(gone.of), "left")
    kept = F.filter(F.split("all.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("all.text")).otherwise(F.array_join(kept, "\n"))
    rows = rows.withColumn("text", text)
    columns = {c: F.col("all")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("lines").isNull(), columns["n_chars"]).otherwise(size)
    return rows.select(*(c.alias(name) for name, c in columns.items()))


def repeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated line of the corpus and the earlier line that stands for it."""
    return repeated_lines(read_table(spark, folder, "documents")).drop("row")
