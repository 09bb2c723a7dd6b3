"""Token ids of a corpus in compressed sections that can be read from any position.

The ids are cut into blocks of 1,024. A block stores its smallest id and packs
the distances to it in the number of bits that 95 % of them fit in; the others
go to an exception list. A section holds about a million ids with the lengths
of its documents and an index of where its blocks start. Sections are rows of a
Parquet table, so any store that Spark reaches can hold them.

A section is little-endian: the header (mark, and the numbers of documents,
ids, blocks and exceptions), then as 32-bit integers the document lengths, the
smallest id and the packed start of each block, the positions and the distances
of the exceptions, then one byte a block for its width, then the packed words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, texts
from starmart.llm.text import blocks
from starmart.llm.tokens import encoder, load_tokenizer
from starmart.session import run_folder

BLOCK, LANES, SECTION_IDS, FIT = 1024, 32, 1 << 20, 0.95
HEADER = struct.Struct("<4sIIII")
MARK = b"PFB1"
END_ID = 0


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks (rows) of 1,024 values under ``2**width`` as ``32 * width`` words each."""
    lanes = values.reshape(-1, LANES, LANES)
    out = np.zeros((len(values), width, LANES), dtype="<u4")
    for k in range(LANES):
        word, shift = divmod(k * width, 32)
        if width:
            out[:, word] |= lanes[:, k] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= lanes[:, k] >> np.uint32(32 - shift)
    return out.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    packed = words.reshape(len(words), width, LANES)
    out = np.zeros((len(words), LANES, LANES), dtype="<u4")
    mask = np.uint32((1 << width) - 1)
    for k in range(LANES if width else 0):
        word, shift = divmod(k * width, 32)
        out[:, k] = packed[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, k] |= packed[:, word + 1] << np.uint32(32 - shift)
        out[:, k] &= mask
    return out.reshape(len(words), BLOCK)


def write_section(documents: list[bytes]) -> bytes:
    """One section from the ids of its documents."""
    lengths = np.array([len(d) // 4 for d in documents], dtype="<u4")
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.empty(n_blocks * BLOCK, dtype="<u4")
    padded[: len(ids)] = ids
    padded[len(ids) :] = ids[-1:] if len(ids) else 0
    padded = padded.reshape(n_blocks, BLOCK)
    least = padded.min(axis=1) if n_blocks else np.zeros(0, "<u4")
    above = padded - least[:, None]
    typical = np.partition(above, int(FIT * BLOCK), axis=1)[:, int(FIT * BLOCK)] if n_blocks else least
    widths = np.frexp(typical.astype(float))[1].astype(np.uint8)
    outliers = np.flatnonzero(above >= (np.uint64(1) << widths.astype(np.uint64))[:, None])
    extra = above.reshape(-1)[outliers]
    above.reshape(-1)[outliers] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    packed = np.empty(starts[-1], dtype="<u4")
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        packed[starts[own][:, None] + np.arange(width * np.int64(LANES))] = pack(above[own], int(width))
    parts = [lengths, least, starts[:-1], outliers, extra]
    return b"".join([
        HEADER.pack(MARK, len(lengths), len(ids), n_blocks, len(outliers)),
        *(p.astype("<u4").tobytes() for p in parts), widths.tobytes(), packed.tobytes()])


def read_section(data: bytes, begin: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The document lengths of a section and its ids from ``begin`` up to ``end``."""
    mark, n_docs, n_ids, n_blocks, n_extra = HEADER.unpack_from(data)
    if mark != MARK:
        raise ValueError("not a section of token ids")
    at, parts = HEADER.size, []
    for n in (n_docs, n_blocks, n_blocks, n_extra, n_extra):
        parts.append(np.frombuffer(data, "<u4", n, at))
        at += 4 * n
    lengths, least, starts, outliers, extra = parts
    widths = np.frombuffer(data, np.uint8, n_blocks, at)
    packed = np.frombuffer(data[at + n_blocks :], "<u4")
    end = n_ids if end is None else min(end, n_ids)
    first, last = begin // BLOCK, -(-end // BLOCK)
    out = np.zeros((max(last - first, 0), BLOCK), dtype="<u4")
    for width in np.unique(widths[first:last]):
        own = np.flatnonzero(widths[first:last] == width)
        words = packed[starts[first + own].astype(np.int64)[:, None] + np.arange(width * np.int64(LANES))]
        out[own] = unpack(words, int(width))
    inside = slice(*np.searchsorted(outliers, [first * BLOCK, last * BLOCK]))
    out.reshape(-1)[outliers[inside] - first * BLOCK] = extra[inside]
    out += least[first:last, None]
    return lengths, out.reshape(-1)[begin - first * BLOCK : end - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the token ids of every whole text to ``path``, in ascending ``doc_id`` order.

    Each document ends with id 0; a null text is empty and has only that. Null
    ids come first; documents that share an id follow each other by text.
    """
    definition = load_tokenizer(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        documents: list[bytes] = []
        ids: list = []

        def section() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([sum(map(len, documents)) // 4]), pa.array([ids], doc_ids),
                 pa.array([write_section(documents)], pa.binary())],
                ["shard", "section", "n_ids", "doc_ids", "data"])

        for batch in blocks(batches):
            doc_ids = pa.list_(batch.schema.field("doc_id").type)
            found = encoder(definition).encode([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()])
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), found):
                documents.append(own + END_ID.to_bytes(4, "little"))
                ids.append(doc_id)
            if sum(map(len, documents)) >= 4 * SECTION_IDS:
                yield section()
                number, documents, ids = number + 1, [], []
        if documents:
            yield section()

    ordered = texts(docs, "doc_id").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        apply, f"shard int, section int, n_ids long, doc_ids array<{kind}>, data binary").write.parquet(path)


def section_starts(files: DataFrame) -> DataFrame:
    """For each ``shard`` and ``section``, the number of ids before it."""
    by_shard = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    by_shard = by_shard.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    own = files.select("shard", "section", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside"))
    return own.join(by_shard, "shard").select("shard", "section", (F.col("before") + F.col("inside")).alias("offset"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id, start, n_tokens, ids_crc32``."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lengths, ids = read_section(batch.column("data")[k].as_py())
                ends = np.cumsum(lengths.astype(np.int64))
                raw = ids.tobytes()
                checks = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array(np.full(n, batch.column("shard")[k].as_py(), "i4")),
                     pa.array(np.full(n, batch.column("section")[k].as_py(), "i4")), pa.array(ends - lengths),
                     pa.array(lengths.astype(np.int64)), pa.array(checks, pa.int64())],
                    ["doc_id", "shard", "section", "inside", "n_tokens", "ids_crc32"])

    found = files.select("shard", "section", "doc_ids", "data").mapInArrow(
        apply, f"doc_id {kind}, shard int, section int, inside long, n_tokens long, ids_crc32 long")
    return found.join(section_starts(files), ["shard", "section"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files and return what the files hold of each."""
    path = run_folder(spark, "llm/token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return token_file_index(spark, path)
