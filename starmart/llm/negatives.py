"""Hard negatives for contrastive training, from exact integer scores of all anchors with all vectors.

Vectors are rounded to integers and cut into blocks; each pair of an anchor block
and a candidate block is one task, whose scores come from Strassen's recursive
multiplication. A task keeps the best few candidates of each anchor, and these
short lists merge into the final ones, so no task ever sees all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import staged

SCALE = 256
ANCHOR_ROWS = 1024
CANDIDATE_ROWS = 4096
#: Tiles with a side of at most this length are multiplied directly.
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are padded with zeros. Every step is an integer operation modulo
    2**64, so the result is exact wherever it fits in 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small tiles, in doubles where these hold every sum exactly."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if a.shape[1] * np.abs(x).max(initial=0) * np.abs(y).max(initial=0) < 1 << 53:
        return (x @ y).astype(np.int64)
    return a @ b


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the floor of ``SCALE`` times each component.

    Rows without an id or a label take no part, nor do those with a null vector or
    a null or non-finite component. Of rows that share an id, the one with the
    smallest label and vector counts.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(whole)
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), rounded.alias("vector")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first.alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List values as the rows of a matrix, shorter ones filled up with zeros."""
    rows = [np.asarray(x.values) for x in column]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _tile(cell: pa.Table) -> tuple:
    """The anchors and the candidates of a cell, the latter by id, and their scores."""
    side = cell.column("anchor").to_numpy()
    order = np.argsort(cell.column("vec_id").to_numpy(), kind="stable")
    anchors, others = (cell.take(pa.array(order[side[order] == s])) for s in (True, False))
    a, b = _matrix(anchors.column("vector")), _matrix(others.column("vector"))
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    return anchors, others, multiply(a, np.ascontiguousarray(b.T))


def _best_positives(count: int):
    def apply(cell: pa.Table) -> pa.Table:
        anchors, others, scores = _tile(cell)
        ids, labels = others.column("vec_id").to_numpy(), others.column("label").to_numpy()
        found = []
        for own, label, row in zip(anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), scores):
            at = np.flatnonzero((labels == label) & (ids != own))
            at = at[np.argsort(~row[at], kind="stable")[:count]]
            found.append((np.full(len(at), own), ids[at], row[at]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return apply


def _best_negatives(count: int, low: int, high: int):
    def apply(cell: pa.Table) -> pa.Table:
        anchors, others, scores = _tile(cell)
        ids, labels = others.column("vec_id").to_numpy(), others.column("label").to_numpy()
        found = []
        for anchor, label, positives, row in zip(
                anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(),
                anchors.column("positives").to_pylist(), scores):
            at = np.flatnonzero(labels != label)
            at = at[np.argsort(~row[at], kind="stable")]
            falling = ~row[at]  # rises where scores fall
            for x in positives:
                least, most = -(-low * x["positive_score"] // 100), high * x["positive_score"] // 100
                begin, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, side="right")
                own = at[begin : min(end, begin + count)]
                found.append((np.full(len(own), anchor), np.full(len(own), x["positive_id"]), ids[own],
                              np.full(len(own), x["positive_score"]), row[own]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return apply


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    none = [np.zeros(0, np.int64)] * len(names)
    return pa.table([np.concatenate(x) for x in zip(none, *parts)], names=names)


def _cells(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int) -> DataFrame:
    """Every pair of an anchor block and a candidate block as a group of its own."""
    rows, columns = (max(1, -(-n // size)) for n, size in ((n_anchors, ANCHOR_ROWS), (n_vectors, CANDIDATE_ROWS)))

    def spread(df: DataFrame, anchor: bool) -> DataFrame:
        own, other = F.pmod(F.xxhash64("vec_id"), F.lit(rows if anchor else columns)), columns if anchor else rows
        df = df.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))
        row, column = (own, F.col("other")) if anchor else (F.col("other"), own)
        return df.withColumns({"row": row, "column": column, "anchor": F.lit(anchor)}).drop("other")

    return spread(anchors, True).unionByName(spread(vectors, False), allowMissingColumns=True).groupBy("row", "column")


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best ``count`` rows of each key, highest score first, ties by id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the SQL condition
    ``anchors`` picks the rows to search for. A score is the inner product of two
    integer vectors. Positives are the best other rows of the anchor's label. A
    negative has another label and a score between ``low`` % and ``high`` % of the
    positive's; one that scores higher is likely a positive without a label.
    Higher scores come first, ties by smaller id, and ``rank`` counts from 1. An
    anchor without positives, or a positive without such negatives, gives no row.

    :func:`integer_vectors` says which rows take part. Vectors of different
    lengths are compared as if the shorter one ended in zeros.
    """
    rows = staged(integer_vectors(vectors), "vectors")
    chosen = rows.where(anchors)
    sizes = chosen.count(), rows.count()
    best = _cells(chosen, rows, *sizes).applyInArrow(
        _best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(best, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _cells(chosen.join(staged(best, "positives"), "vec_id"), rows, *sizes).applyInArrow(
        _best_negatives(negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
