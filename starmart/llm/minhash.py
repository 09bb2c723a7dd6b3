"""Near-duplicate documents: equal shingles, found by a multi-index join of b-bit MinHash signatures.

A signature holds the lowest ``BITS`` bits of ``CHUNKS * CHUNK`` minima. By the
pigeonhole principle, two signatures with at most ``CHUNKS * (ERRORS + 1) - 1``
different minima have a chunk in which at most ``ERRORS`` differ. Each chunk is
therefore indexed once for every choice of ``ERRORS`` minima left out, and
signatures within that distance always share a key. A pair at similarity 0.8 is
only missed if every chunk has more errors than that, which happens about once in
a million such pairs.

Documents that share a key and have near signatures form clusters. Within a cluster the full shingle sets
are compared, so every link that is reported is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged
from starmart.llm.graph import components
from starmart.llm.text import UNITS, Texts, blocks, mix, signed

BITS = 16
CHUNKS = 16
CHUNK = 7
ERRORS = 1
#: Equal minima of near signatures. Sets at similarity 0.8 have fewer once in ten million pairs.
NEAR = 64
#: Signatures of one key that a worker compares.
HELD = 1 << 15
#: Shingles compared in one task; larger clusters are cut into blocks of about this size.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(42)
_FACTORS = _RANDOM.integers(0, 1 << 32, CHUNKS * CHUNK, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, CHUNKS * CHUNK, dtype=np.uint32)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, CHUNK, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, laid end to end, and their bounds.

    A text with fewer than ``size`` words has one shingle, the whole of it; one
    without words has none.
    """
    texts = Texts(column)
    words = texts.word_hashes(lower=True)
    hashes, at = texts.shingles(words, size)
    weights, _ = UNITS.upto(size)
    sets = []
    for i, n in enumerate(texts.counts):
        if 0 < n < size:
            own = words[texts.first[i] : texts.first[i + 1]]
            sets.append(mix(np.array([(own * weights[:n]).sum() + np.uint64(n)], dtype=np.uint64)))
        else:
            sets.append(np.unique(hashes[at[i] : at[i + 1]]))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), bounds


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, equal for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return signed(mix(total[bounds[1:]] - total[bounds[:-1]]))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The b-bit minima of each set, a row each; zeros for an empty set."""
    out = np.zeros((len(bounds) - 1, len(_FACTORS)), dtype=np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            out[full, k] = np.minimum.reduceat(values * factor + shift, bounds[full]) & np.uint32((1 << BITS) - 1)
    return out


def chunk_keys(rows: np.ndarray) -> np.ndarray:
    """The index keys of each signature: every chunk with every choice of ``ERRORS`` minima left out."""
    parts = rows.reshape(len(rows), CHUNKS, CHUNK).astype(np.uint64) * _WEIGHTS
    whole = parts.sum(axis=2, dtype=np.uint64)
    keys = []
    for number, left_out in enumerate(combinations(range(CHUNK), ERRORS)):
        salt = np.arange(CHUNKS, dtype=np.uint64) + np.uint64(CHUNKS * number)
        keys.append(mix(whole - parts[:, :, left_out].sum(axis=2, dtype=np.uint64)) + mix(salt + np.uint64(1)))
    return mix(np.concatenate(keys, axis=1))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``set_id`` and ``signature`` of every whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, bounds = shingle_sets(batch.column("text"), shingle_words)
            rows = [row.tobytes() for row in signatures(hashes, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(np.diff(bounds)),
                 pa.array(set_ids(hashes, bounds)), pa.array(rows, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_id", "signature"])

    return _keyed(docs).select("doc_id", "row_key", "text").mapInArrow(
        apply, f"doc_id {kind}, row_key long, n_shingles long, set_id long, signature binary")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with their text as bytes and a hash that finds a row again, also where ids are missing."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, set_id)`` rows, one for each index key of a set."""
    for batch in batches:
        keys = chunk_keys(_matrix(batch.column("signature")))
        ids = np.repeat(batch.column("set_id").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(signed(keys.ravel())), pa.array(ids)], ["key", "set_id"])


def _matrix(signature: pa.Array) -> np.ndarray:
    """Signatures as rows of minima."""
    return np.frombuffer(b"".join(signature.to_pylist()), np.uint16).reshape(len(signature), -1)


def near_signatures(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all near signatures of each group; ``group`` is sorted.

    All rows are compared with the first of their group at once. Groups in which
    some are not near it are then searched breadth-first.
    """
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    leader = np.repeat(first, np.diff(np.append(first, len(group))))
    near = np.count_nonzero(rows == rows[leader], axis=1) >= NEAR
    a, b = [np.flatnonzero(near)], [leader[near]]
    ends = np.append(first[1:], len(group))
    mixed = np.add.reduceat(~near, first) > 0
    for start, end in zip(first[mixed & (ends - first > 2)], ends[mixed & (ends - first > 2)]):
        rest = start + np.flatnonzero(~near[start:end])
        queue = list(start + 1 + np.flatnonzero(near[start + 1 : end]))
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            at = queue.pop()
            found = np.count_nonzero(rows[rest] == rows[at], axis=1) >= NEAR
            a.append(rest[found])
            b.append(np.full(len(a[-1]), at))
            queue.extend(rest[found])
            rest = rest[~found]
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _near_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` between near signatures, from rows sorted by group."""
    held: list[pa.RecordBatch] = []

    def links() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids = rows.column("set_id").to_numpy()
        a, b = near_signatures(rows.column("group").to_numpy(), _matrix(rows.column("signature")))
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last group of a batch may go on in the next one.
        group = batch.column("group").to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        if last or (held and held[-1].column("group")[-1].as_py() != group[0]):
            held.append(batch.slice(0, last))
            yield links()
            held = []
        held.append(batch.slice(last))
    if held:
        yield links()


def clusters(found: DataFrame) -> DataFrame:
    """``(node, root)`` for the sets with near signatures, directly or through others.

    Sets that share an index key are candidates. In a large corpus many
    unrelated texts share one by chance, so their whole signatures are compared
    before they are joined; otherwise such chance links would chain most of the corpus
    together. Keys with the same sets count once. Sets of a key with more than ``HELD``
    are joined without that comparison.
    """
    sets = staged(found.where("n_shingles > 0").select("set_id", "signature").dropDuplicates(["set_id"]),
                  "minhash-signatures")
    same = Window.partitionBy("key")
    keyed = sets.mapInArrow(_index, "key long, set_id long").select(
        "set_id", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"),
        F.count(F.lit(1)).over(same).alias("size"),
        F.sum(F.shiftright(F.xxhash64("set_id"), 32)).over(same).alias("total"))
    groups = keyed.where("low <> high").select(
        F.xxhash64("low", "high", "size", "total").alias("group"), "set_id", "low", "size").distinct()
    groups = staged(groups, "minhash-groups")
    near = groups.where(F.col("size") <= HELD).select("group", "set_id").join(sets, "set_id")
    near = near.repartition("group").sortWithinPartitions("group").mapInArrow(_near_links, "a long, b long")
    large = groups.where(F.col("size") > HELD).select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    return components(near.union(large))


def similar_sets(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over pairs of at least ``percent`` % similarity.

    Breadth-first: each set is compared with those that no earlier one has
    reached, so groups of copies cost one comparison a set.
    """
    n, size = len(bounds) - 1, np.diff(bounds)
    tokens, token = np.unique(hashes, return_inverse=True)
    root, marked = np.arange(n), np.zeros(len(tokens), dtype=np.int32)
    rest, rest_tokens = np.arange(n), token
    for start in range(n):
        if root[start] != start or not len(rest):
            continue
        queue = [start]
        while queue:
            at = queue.pop()
            if at == start:
                keep = rest != start
                rest_tokens, rest = rest_tokens[np.repeat(keep, size[rest])], rest[keep]
            if not len(rest):
                break
            own = token[bounds[at] : bounds[at + 1]]
            marked[own] = 1
            firsts = np.cumsum(size[rest]) - size[rest]
            both = np.add.reduceat(marked[rest_tokens], firsts)
            marked[own] = 0
            near = 100 * both >= percent * (size[at] + size[rest] - both)
            if near.any():
                queue.extend(rest[near])
                root[rest[near]] = start
                rest_tokens, rest = rest_tokens[np.repeat(~near, size[rest])], rest[~near]
    return root


def _verify(shingle_words: int, percent: int):
    def apply(cell: pa.Table) -> pa.Table:
        column = cell.column("text").combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        hashes, bounds = shingle_sets(column, shingle_words)
        ids = set_ids(hashes, bounds)
        root = similar_sets(hashes, bounds, percent)
        far = ids != ids[root]
        return pa.table({"a": ids[far], "b": ids[root[far]]})

    return apply


def verified_links(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets of the same ``cluster`` and ``cell``, from their whole texts."""
    return rows.select("cluster", "cell", "text").groupBy("cluster", "cell").applyInArrow(
        _verify(shingle_words, percent), "a long, b long")


def similarity_links(docs: DataFrame, found: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all different shingle sets with at least ``percent`` % similarity.

    A cluster that is too large for one task is cut into blocks twice, at random
    both times, which joins nearly all copies in it. Sets that are then still
    outside its largest group are compared with every block of the cluster.
    """
    roots = clusters(found)
    members = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "cluster")
    sets = found.groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n_shingles"))
    members = staged(members.join(sets, "set_id"), "minhash-members")
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(staged(sizes, "minhash-sizes"), "cluster")
    cells = F.when(F.col("blocks") == 1, F.array(F.lit("all"))).otherwise(F.array(
        *(F.concat_ws("-", F.lit(turn), F.pmod(F.xxhash64("set_id", F.lit(turn)), "blocks")) for turn in (1, 2))))
    texts = staged(_keyed(docs).join(members, "row_key").select("set_id", "cluster", "blocks", "text"), "minhash-texts")
    links = staged(verified_links(texts.withColumn("cell", F.explode(cells)), shingle_words, percent), "minhash-links")
    rest = _outliers(texts.where("blocks > 1").select("set_id", "cluster", "blocks"), links)
    if rest is None:
        return links
    texts = texts.where("blocks > 1").join(rest, ["cluster", "set_id"])
    own, other = F.pmod(F.xxhash64("set_id"), "blocks"), F.pmod(F.xxhash64("set_id"), "outlier_blocks")
    sides = texts.withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("outlier_blocks") - 1), lambda k: F.concat_ws("-", own, k))))
    outliers = texts.where("outlier").withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.concat_ws("-", k, other))))
    return links.union(staged(verified_links(sides.union(outliers), shingle_words, percent), "minhash-links"))


def _outliers(large: DataFrame, links: DataFrame) -> DataFrame | None:
    """The sets of large clusters, marked where they are outside the cluster's largest group; None without such."""
    if large.isEmpty():
        return None
    named = large.join(components(links), F.col("set_id") == F.col("node"), "left").select(
        "cluster", "set_id", F.coalesce("root", "set_id").alias("root"))
    named = staged(named, "minhash-large")
    groups = named.groupBy("cluster", "root").count()
    largest = groups.groupBy("cluster").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / F.lit(1000)).cast("int").alias("outlier_blocks"))
    marked = named.join(staged(largest.where("outlier_blocks > 0"), "minhash-largest"), "cluster").select(
        "cluster", "set_id", "outlier_blocks", (F.col("root") != F.col("largest")).alias("outlier"))
    return None if marked.isEmpty() else marked


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (ASCII capitals lower-cased) have a similarity of at least ``percent`` %:
    shared shingles to all shingles of both. ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links, itself included, and only that
    document is ``kept``.

    Texts without words, null ones included, are linked with nothing. Repeated
    rows come back as often as they came. Rows without an id join groups, but
    name one (as null, and kept) only if it has no other id.
    """
    found = staged(sketches(docs, shingle_words), "minhash-sketches")
    roots = components(similarity_links(docs, found, shingle_words, percent))
    sets = found.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    sets = staged(sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")), "minhash-sets")
    groups = staged(sets.groupBy("root").agg(F.min("first_id").alias("component_id")), "minhash-groups")
    named = staged(sets.join(groups, "root").select("set_id", "component_id"), "minhash-named")
    rows = found.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id").join(named, "set_id").select(
        "doc_id", "n_shingles", "component_id")
    alone = found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the documents by pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
