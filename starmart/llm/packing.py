"""Batches of similar lengths that waste as little padding as possible.

A histogram of all lengths, at most one row per length, goes to the driver. An
exact dynamic programme picks the bucket lengths with the least padding. Inside
each bucket, sequences fill batches of a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged, texts
from starmart.llm.text import blocks
from starmart.llm.tokens import encoder, load_tokenizer

MAX_LENGTH, BUCKETS, BATCH_TOKENS = 4096, 16, 65_536
#: About so many sequences of a bucket are numbered by one task.
ROWS_PER_RUN = 50_000


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, with one for the end of the document."""
    definition = load_tokenizer(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = encoder(definition).encode([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()])
            counts = pa.array([len(x) // 4 + 1 for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return texts(docs, "doc_id").mapInArrow(apply, f"doc_id {kind}, n_tokens long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths (at most ``buckets``) that pad the sequences least.

    ``lengths`` ascend without repeats; a sequence goes to the shortest bucket
    that holds it.
    """
    n = len(lengths)
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.append(0.0, np.full(n, np.inf))  # by the number of lengths covered
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):  # tokens with padding; the tokens themselves are the same for any choice
            total = best[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            i = int(total.argmin())
            if total[i] < new[j]:
                new[j], choice[j] = total[i], i
        best = new
        choices.append(choice)
    found, j = [], n
    for choice in reversed(choices):
        if j and choice[j] >= 0:
            found.append(int(lengths[j - 1]))
            j = int(choice[j])
    return found[::-1]


def pack_sequences(lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every document of ``lengths(doc_id, n_tokens)`` into padded batches.

    A document over ``max_length`` tokens is cut into pieces of that length and
    a rest, so all its tokens are used. Returns for each piece ``doc_id``,
    ``piece``, ``first_token``, ``n_tokens``, the ``bucket`` (padded length),
    and its ``batch`` and ``slot`` there. Each batch of a bucket is full, except
    for the last. Repeated rows are packed as often as they come.
    """
    pieces = lengths.where("n_tokens > 0").select(
        "doc_id", "n_tokens",
        F.explode(F.sequence(F.lit(0), ((F.col("n_tokens") - 1) / max_length).cast("int"))).alias("piece"))
    begin = F.col("piece").cast("long") * max_length
    pieces = pieces.select("doc_id", "piece", begin.alias("first_token"),
                           F.least(F.lit(max_length), F.col("n_tokens") - begin).cast("int").alias("n_tokens"))
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    sizes = np.array([tuple(r) for r in histogram], dtype=np.int64).reshape(-1, 2)
    limits = bucket_lengths(sizes[:, 0], sizes[:, 1], buckets) or [max_length]

    def by_bucket(values: list[int]):
        pairs = list(zip(limits, values))
        return reduce(lambda rest, x: F.when(F.col("n_tokens") <= x[0], x[1]).otherwise(rest),
                      reversed(pairs[:-1]), F.lit(pairs[-1][1]))

    held = np.searchsorted(limits, sizes[:, 0])
    runs = [int(sizes[held == k, 1].sum()) // ROWS_PER_RUN + 1 for k in range(len(limits))]
    run = F.pmod(F.xxhash64("doc_id", "piece"), by_bucket(runs)).cast("int")
    placed = pieces.withColumn("bucket", by_bucket(limits)).withColumn("run", run)
    before = Window.partitionBy("bucket").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket", "run").count().select(
        "bucket", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("bucket", "run").orderBy("doc_id", "piece", "n_tokens")
    numbered = placed.withColumn("inside", F.row_number().over(inside) - 1).join(starts, ["bucket", "run"])
    at, room = F.col("before") + F.col("inside"), F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return numbered.select("doc_id", "piece", "first_token", "n_tokens", "bucket",
                           F.floor(at / room).alias("batch"), (at % room).cast("int").alias("slot"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every document, by its token count, in padded batches."""
    return pack_sequences(staged(token_counts(docs), "token-counts"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table in padded batches."""
    return pack_documents(read_table(spark, folder, "documents"))
