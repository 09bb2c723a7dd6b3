"""Near-duplicate documents: SimHash fingerprints linked by pigeonring filtering.

A fingerprint is cut into ``distance + 1`` segments arranged in a ring. If two
fingerprints differ in at most ``distance`` bits, then from some segment on,
every chain of ``l`` consecutive segments differs in at most
``l * distance / (distance + 1)`` bits. The first segment of that chain is
therefore equal and the second differs in one bit at most, so one of its halves
is equal too: these two equal parts are the join key. Within a key, longer
chains are checked one by one before the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged, texts
from starmart.llm.graph import components, local_components
from starmart.llm.text import blocks

SEED = 42
LANES = np.uint64(0x0101010101010101)
#: Fingerprints compared with each other in one go; larger groups are cut into blocks.
BLOCK_ROWS = 2048


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` lower-cased words, or of the whole of a shorter text."""
    words = text.lower().split()
    if not words:
        return []
    line = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(line, SEED)]
    at = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    return [digest(line[i : j - 1], SEED) for i, j in zip(at, at[size:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits that over half of each group has set."""
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    runs = -(-sizes // 255)  # a byte counts up to 255
    group = np.repeat(np.arange(len(full)), runs)
    first = np.cumsum(runs) - runs
    begin = (np.cumsum(sizes) - sizes)[group] + 255 * (np.arange(len(group)) - first[group])
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & LANES
        ones = np.add.reduceat(lanes, begin).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(ones.astype(np.int64), first, axis=0)
        over = 2 * ones > sizes[:, None]
        for byte in range(8):
            out[full] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` of every whole text.

    A text without words (or null) has fingerprint zero.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, counts = [], []
            for text in batch.column("text"):
                own = shingle_hashes(text.as_py(), shingle_words)
                counts.append(len(own))
                hashes.append(np.array(own, dtype=np.uint64))
            bits = majority_bits(np.concatenate(hashes), np.array(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return texts(docs, "doc_id").mapInArrow(apply, f"doc_id {kind}, fingerprint long")


def _edges(distance: int) -> list[int]:
    """Where the segments of a fingerprint begin, and 64."""
    return [round(64 * i / (distance + 1)) for i in range(distance + 2)]


def _mask(begin: int, end: int) -> int:
    return (1 << end) - (1 << begin)


def ring_keys(fingerprint: str, distance: int):
    """An array of the join keys of a fingerprint: two for each segment that a chain may start at."""
    edges, keys = _edges(distance), []
    for i in range(distance + 1):
        j = (i + 1) % (distance + 1)
        middle = (edges[j] + edges[j + 1]) // 2
        for half in ((edges[j], middle), (middle, edges[j + 1])):
            mask = _mask(edges[i], edges[i + 1]) | _mask(*half)
            mask -= (mask >> 63) << 64
            part = F.col(fingerprint).bitwiseAND(F.lit(mask).cast("long"))
            keys.append(F.struct(F.lit(len(keys)).cast("int").alias("part"), part.alias("bits")))
    return F.array(*keys)


def linked_rows(group: np.ndarray, part: np.ndarray, side: np.ndarray, bits: np.ndarray,
                distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equal ``group`` within ``distance`` bits, as a forest of (row, root row).

    ``side`` is 0 where all rows of a group are compared; where two blocks meet
    it is 1 or 2, and only rows of different sides are.
    """
    edges, ring = _edges(distance), distance + 1
    chains = np.zeros((2 * ring, ring), dtype=np.uint64)
    for key in range(2 * ring):
        mask = 0
        for step in range(ring):
            at = (key // 2 + step) % ring
            mask |= _mask(edges[at], edges[at + 1])
            chains[key, step] = mask
    found, pending = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []
    at, step = np.arange(len(group)), 0
    while len(at):
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at + step] == group[at]]
        near = at[(side[at] == 0) | (side[at] != side[at + step])]
        differ = bits[near] ^ bits[near + step]
        for length in range(1, ring + 1):
            budget = length * distance // ring
            keep = np.bitwise_count(differ & chains[part[near], length - 1]) <= budget
            near, differ = near[keep], differ[keep]
        if len(near):
            pending.append((near, near + step))
        if sum(len(x) for x, _ in pending) > 1_000_000 or (pending and not len(at)):
            a, b = (np.concatenate([found[k], *(x[k] for x in pending)]) for k in (0, 1))
            root = local_components(len(group), a, b)
            linked = np.flatnonzero(root != np.arange(len(group)))
            found, pending = (linked, root[linked]), []
    return found


def _compare(distance: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            last = batch is None
            rows = rest if last else {k: batch.column(k).to_numpy(zero_copy_only=False) for k in
                                      ("part", "bits", "cell", "side", "fingerprint")}
            if not last and rest is not None:
                rows = {k: np.concatenate([rest[k], rows[k]]) for k in rows}
            if rows is None or not len(rows["part"]):
                continue
            new = np.ones(len(rows["part"]), dtype=bool)
            new[1:] = False
            for k in ("part", "bits", "cell"):
                new[1:] |= rows[k][1:] != rows[k][:-1]
            cut = len(new) if last else int(np.flatnonzero(new)[-1])  # the last group may go on
            rest = {k: v[cut:] for k, v in rows.items()}
            if cut:
                a, b = linked_rows(np.cumsum(new[:cut]), rows["part"][:cut], rows["side"][:cut],
                                   rows["fingerprint"][:cut].view(np.uint64), distance)
                f = rows["fingerprint"]
                yield pa.RecordBatch.from_arrays([pa.array(f[a]), pa.array(f[b])], ["a", "b"])

    return apply


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def links(classes: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all different fingerprints within ``distance`` bits.

    Takes distinct fingerprints. Chains of links, not all pairs, come back: two
    fingerprints are connected by them exactly if near ones connect them. A key
    with many fingerprints is cut into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    if distance == 0:
        return classes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = classes.select("fingerprint", F.explode(ring_keys("fingerprint", distance)).alias("key"))
    keyed = keyed.select("key.part", "key.bits", "fingerprint")
    sizes = keyed.groupBy("part", "bits").count().where("count > 1")
    keyed = keyed.join(sizes, ["part", "bits"])
    n = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    keyed = keyed.withColumn("n", n).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "n").cast("int"))
    # The cell of blocks x <= y has number x * n + y; its rows come from both blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    cells = keyed.select("part", "bits", "fingerprint", "n", "own", other.alias("other"))
    cells = cells.select(
        "part", "bits", "fingerprint",
        (F.least("own", "other").cast("long") * F.col("n") + F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
        .otherwise(2).alias("side"))
    cells = cells.repartition("part", "bits", "cell").sortWithinPartitions("part", "bits", "cell")
    return cells.mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked where their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that a
    document reaches over links, itself included. Repeated rows come back as
    often as they came. Null ids count as no id: they join groups, but name one
    only (as null) if it has no other id.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(classes.select("fingerprint"), distance))
    nodes = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    nodes = staged(nodes, "near-nodes")
    groups = staged(nodes.groupBy("root").agg(F.min("first_id").alias("component_id")), "near-groups")
    named = staged(nodes.join(groups, "root").select("fingerprint", "component_id"), "near-names")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    Rows that share an id are told apart by their texts: of a group, the one
    whose text has the smallest hash stays, and one of rows with the same id and
    text. Rows without an id stay, as nothing tells them apart.
    """
    named, key = docs.where("doc_id is not null"), F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(named.select(key.alias("doc_id"), "text"), shingle_words, distance)
    kept = found.where("doc_id = component_id").select("doc_id.*").distinct()
    rows = named.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    rows = rows.join(kept, ["doc_id", "text_hash"], "left_semi")
    first = rows.groupBy("doc_id", "text_hash").agg(F.first("row").alias("row"))
    return first.select("row.*").union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
