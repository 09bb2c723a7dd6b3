"""Documents that contain benchmark items, found by fingerprints of item-sized windows.

A window can only be similar to an item if they share a run of five words. Such
runs mark where windows are worth a look; each window is as long as the item
that the run comes from. Its SimHash is looked up in an index of the fingerprints
of items of that length: cut into four blocks, two fingerprints within the radius
are close in some block, so the index misses none. Weighted similarity of all
runs decides. An item under five words counts as one run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged, texts
from starmart.llm.simhash import majority_bits
from starmart.llm.text import Texts, blocks

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Similar windows differ from an item in about ten bits, and one in four thousand in over twenty.
RADIUS = 20
#: Fingerprints within the radius differ by so few bits in one of their four blocks of 16 bits.
BLOCK_RADIUS = [(RADIUS - 3 + k) // 4 for k in range(4)]
#: Size of the index that workers hold, and what an item and each of its words take there.
PASS_BYTES, ITEM_BYTES, WORD_BYTES = 1 << 26, 200, 28
FILTER_BITS = 22
#: Bits that tell which runs any item has, where one index can't hold all items.
SHARED_FILTER_BITS = 26


def item_runs(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words of each text, a shorter text as one run, and their bounds by text."""
    words = block.word_hashes(lower=True)
    hashes, bounds = block.shingles(words, SHINGLE_WORDS)
    owner = [np.repeat(np.arange(block.n), np.diff(bounds))]
    every = [hashes]
    for size in range(1, SHINGLE_WORDS):
        hashes, bounds = block.shingles(words, size)
        short = np.flatnonzero(block.counts == size)
        owner.append(short)
        every.append(hashes[bounds[short]])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(every)[order], np.searchsorted(owner[order], np.arange(block.n + 1))


class ItemIndex:
    """Benchmark items by the hashes of their runs of words and by fingerprint."""

    def __init__(self, item_ids: list, items: list[bytes]):
        block = Texts(pa.array(items, pa.large_binary()))
        self.item_ids = item_ids
        self.runs, self.bounds = item_runs(block)
        size = np.diff(self.bounds)
        owner = np.repeat(np.arange(block.n), size)
        # A run of words that many items share says little about each of them.
        order = np.lexsort((owner, self.runs))
        run, of = self.runs[order], owner[order]
        new = np.append(True, run[1:] != run[:-1])[: len(run)]
        other = new | np.append(True, of[1:] != of[:-1])[: len(run)]
        self.weight = np.ones(len(run), dtype=np.float32)
        self.weight[order] = 1 / np.bincount(np.cumsum(new) - 1, other)[np.cumsum(new) - 1]

        # Windows follow from the place of a run and the length of the item, however many items agree in both.
        long = np.flatnonzero((block.counts >= SHINGLE_WORDS)[owner])
        place = (long - self.bounds[owner[long]]).astype(np.int32), size[owner[long]].astype(np.int32)
        order = np.lexsort((*place, self.runs[long]))
        rows = [x[order] for x in (self.runs[long], *place)]
        new = np.ones(len(order), dtype=bool)
        new[1:] = np.any([x[1:] != x[:-1] for x in rows], axis=0)
        self.known, self.offset, self.size = (x[new] for x in rows)
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self._short(self.known)] = True

        self.phrases = {}
        for words in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(block.counts == words)
            if len(short):
                short = short[np.argsort(self.runs[self.bounds[short]], kind="stable")]
                self.phrases[words] = self.runs[self.bounds[short]], short

        self.prints = majority_bits(self.runs, size)
        usable = np.flatnonzero(block.counts >= SHINGLE_WORDS)
        self.near = []
        for digits in self.prints[usable].view(np.uint16).reshape(-1, 4).T:
            key = (size[usable] << 16) | digits
            order = np.argsort(key, kind="stable")
            values, first = np.unique(key[order], return_index=True)
            self.near.append((values, np.append(first, len(key)), usable[order].astype(np.int32)))

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - FILTER_BITS)

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of runs that items have too, each with every place in an item (by row of the index)."""
        at = np.flatnonzero(self.maybe[self._short(hashes)])
        return matches(self.known, hashes, at)

    def candidates(self, fingerprint: np.uint64, size: int) -> np.ndarray:
        """All items of ``size`` runs within the radius of a fingerprint."""
        found = [np.zeros(0, dtype=np.int32)]
        for digit, radius, (values, first, items) in zip(
                np.array([fingerprint]).view(np.uint16), BLOCK_RADIUS, self.near):
            low, high = np.searchsorted(values, [size << 16, (size + 1) << 16])
            close = np.bitwise_count((values[low:high] & 0xFFFF) ^ int(digit)) <= radius
            found += [items[first[k] : first[k + 1]] for k in (low + np.flatnonzero(close)).tolist()]
        found = np.unique(np.concatenate(found))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= RADIUS]

    def similarity(self, window: tuple[np.ndarray, np.ndarray], item: int) -> float:
        """Shared weight of the runs of a window and an item, over the weight of all.

        Runs that the item does not have weigh as much as its own do on average,
        so that an edit counts the same whether or not other items share the text.
        """
        own = slice(self.bounds[item], self.bounds[item + 1])
        (a, na), (b, first, nb) = window, np.unique(self.runs[own], return_index=True, return_counts=True)
        every = np.union1d(a, b)
        counts = np.zeros((2, len(every)))
        counts[0, np.searchsorted(every, a)] = na
        counts[1, np.searchsorted(every, b)] = nb
        weight = np.full(len(every), self.weight[own].mean(dtype=float))
        weight[np.searchsorted(every, b)] = self.weight[own][first]
        return float((counts.min(axis=0) * weight).sum() / (counts.max(axis=0) * weight).sum())


def matches(known: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the positions ``at`` hold a hash that the sorted ``known`` has, with each row that has it."""
    low, high = (np.searchsorted(known, hashes[at], side=s) for s in ("left", "right"))
    n = high - low
    return np.repeat(at, n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def find_phrases(index: ItemIndex, block: Texts, words: np.ndarray, whole_lines: bool) -> dict[tuple[int, int], tuple]:
    """The first place of each item under five words in each text, or the first that fills a line."""
    found = {}
    if not index.phrases:
        return found
    line = np.searchsorted(np.flatnonzero(block.data == 10), block.starts)
    text = np.repeat(np.arange(block.n), block.counts)
    new = np.ones(len(words) + 1, dtype=bool)
    new[1:-1] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    line = np.cumsum(new)
    for size, (known, items) in index.phrases.items():
        hashes, bounds = block.shingles(words, size)
        at, rows = matches(known, hashes, np.arange(len(hashes)))
        owner = np.searchsorted(bounds, at, side="right") - 1
        place = at - bounds[owner]
        if whole_lines:
            first = block.first[owner] + place
            alone = new[first] & new[first + size] & (line[first] == line[first + size - 1])
            owner, place, rows = owner[alone], place[alone], rows[alone]
        pairs, first = np.unique(np.stack([owner, items[rows]], axis=1), axis=0, return_index=True)
        found |= {(text, item): (k, size, 1.0) for (text, item), k in zip(pairs.tolist(), place[first].tolist())}
    return found


def find_items(index: ItemIndex, column: pa.Array, whole_lines: bool = False) -> list[tuple[int, int, int, int, float]]:
    """``(text, item, first word, words, similarity)`` of the best window of each item in each text.

    With ``whole_lines``, items under five words only count where they fill a line.
    """
    block = Texts(column)
    words = block.word_hashes(lower=True)
    best = find_phrases(index, block, words, whole_lines)
    hashes, bounds = block.shingles(words, SHINGLE_WORDS)
    at, rows = index.anchors(hashes)
    owner = np.searchsorted(bounds, at, side="right") - 1
    size = index.size[rows]
    begin = np.maximum(at - index.offset[rows], bounds[owner])
    end = np.minimum(at - index.offset[rows] + size, bounds[owner + 1])
    windows = np.unique(np.stack([owner, begin, end, size], axis=1), axis=0) if len(at) else []
    for text, a, b, size in np.asarray(windows).tolist():
        own = hashes[a:b]
        items = index.candidates(majority_bits(own, np.array([b - a]))[0], size)
        counted = np.unique(own, return_counts=True) if len(items) else None
        for item in items.tolist():
            found = index.similarity(counted, item)
            if found >= SIMILARITY and found > best.get((text, item), (0, 0, 0.0))[2]:
                best[text, item] = (a - int(bounds[text]), b - a + SHINGLE_WORDS - 1, found)
    return [(*key, *value) for key, value in best.items()]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of words of each item, with their length."""
    for batch in blocks(batches):
        block = Texts(batch.column("text"))
        hashes, bounds = item_runs(block)
        runs = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        words = np.repeat(np.minimum(block.counts, SHINGLE_WORDS), [len(x) for x in runs])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs).view(np.int64)), pa.array(words)], ["run", "words"])


def index_bytes() -> Column:
    """About how much of an index an item takes."""
    return F.size(F.split("text", "[ \\t-\\r]+")).cast("long") * WORD_BYTES + ITEM_BYTES


def runs_of_many_items(benchmark: DataFrame) -> DataFrame | None:
    """``run``, ``words`` and the number of ``items`` that have it, or None if one index can hold all items."""
    chosen = benchmark.where("text is not null")
    if (chosen.agg(F.sum(index_bytes())).first()[0] or 0) <= PASS_BYTES:
        return None
    runs = texts(chosen).mapInArrow(_runs, "run long, words long")
    return staged(runs.groupBy("run", "words").agg(F.count("*").alias("items")), "item-runs")


def weigh_by_all_items(index: ItemIndex, runs: DataFrame) -> ItemIndex:
    """The index with weights from ``runs``, those of all items."""
    known = runs.sparkSession.createDataFrame(pa.table({"run": np.unique(index.runs).view(np.int64)}))
    found = runs.where("items > 1").join(known, "run").toArrow()
    run = found.column("run").to_numpy().view(np.uint64)
    order = np.argsort(run)
    at, rows = matches(run[order], index.runs, np.arange(len(index.runs)))
    index.weight[at] = 1 / found.column("items").to_numpy()[order][rows]
    return index


def item_passes(benchmark: DataFrame, runs: DataFrame | None) -> Iterator[ItemIndex]:
    """Indexes over all items, of a bounded size each; null texts are left out.

    Weights come from all items, whatever the pass.
    """
    def index() -> ItemIndex:
        made = ItemIndex(ids, items)
        return made if runs is None else weigh_by_all_items(made, runs)

    ids, items, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text", index_bytes().alias("size")).toLocalIterator():
        if items and size + row["size"] > PASS_BYTES:
            yield index()
            ids, items, size = [], [], 0
        ids.append(row["item_id"])
        items.append(row["text"].encode())
        size += row["size"]
    if items:
        yield index()


def shares_runs(runs: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A test for texts that have a run of words in common with any item; it may also pass a few others."""
    slot = f"shiftrightunsigned(run, {64 - SHARED_FILTER_BITS})"
    found = runs.groupBy(F.expr(f"shiftrightunsigned({slot}, 6)").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({slot} & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (SHARED_FILTER_BITS - 6), dtype=np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    sizes = [r["words"] for r in runs.where("words > 0").select("words").distinct().collect()]
    shared = runs.sparkSession.sparkContext.broadcast(bits)

    def test(column: pa.Array) -> np.ndarray:
        block = Texts(column)
        words, found = block.word_hashes(lower=True), np.zeros(block.n, dtype=bool)
        for size in sizes:
            hashes, bounds = block.shingles(words, size)
            slot = hashes >> np.uint64(64 - SHARED_FILTER_BITS)
            hit = np.flatnonzero(shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            found[np.searchsorted(bounds, hit, side="right") - 1] = True
        return found

    return test


def marked(docs: DataFrame, test: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """All columns of ``docs`` in a ``row``, and whether its text passes the test as ``marked``."""
    chosen = texts(docs.select(F.struct("*").alias("row"), "text"), "row")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(test(batch.column("text")))], ["row", "marked"])

    return chosen.mapInArrow(apply, chosen.select("row", F.lit(True).alias("marked")).schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and
    the ``similarity`` of the best passage, 0.8 or more. ASCII case does not
    count. Items under five words must occur unchanged; items without words match
    nothing. Repeated rows of either table are reported as often as they come.
    Windows are as long as the item, so a copy with words added or left out gets
    a slightly lower similarity than it would in a window of its own length.

    If one index can't hold all items, the documents are still read once: those
    that share no run of words with any item are left out of the searches.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    kinds = (f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, "
             "first_word long, n_words long, similarity double")
    runs, docs, found = runs_of_many_items(benchmark), docs.select("doc_id", "text"), None
    if runs is not None:
        docs = staged(marked(docs, shares_runs(runs)).where("marked").select("row.*"), "item-suspects")
    chosen = texts(docs, "doc_id")
    for index in item_passes(benchmark, runs):
        shared = spark.sparkContext.broadcast(index)

        def apply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                leaks = find_items(shared.value, batch.column("text"))
                text, item, first, words, similar = (list(x) for x in zip(*leaks)) if leaks else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())),
                     pa.array([shared.value.item_ids[k] for k in item], None if item else pa.int64()),
                     pa.array(first, pa.int64()), pa.array(words, pa.int64()), pa.array(similar, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        part = chosen.mapInArrow(apply, kinds)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], kinds) if found is None else found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    An item under five words only counts where it fills a line of its own, as
    phrases so short stand inside many clean texts.
    """
    runs, clean = runs_of_many_items(benchmark), None
    if runs is not None:
        both = staged(marked(docs, shares_runs(runs)), "item-suspects")
        clean, docs = (both.where(x).select("row.*") for x in ("not marked", "marked"))
    for index in item_passes(benchmark, runs):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def leaks(column: pa.Array, shared=shared) -> np.ndarray:
            found = np.zeros(len(column), dtype=bool)
            found[[leak[0] for leak in find_items(shared.value, column, whole_lines=True)]] = True
            return found

        docs = marked(docs, leaks).where("not marked").select("row.*")
        if runs is not None:
            docs = staged(docs, "item-pass")
    return docs if clean is None else clean.union(docs)


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the corpus, by document."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
