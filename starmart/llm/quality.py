"""A quality score for every document, learned from labelled ones.

Random Fourier features approximate a Gaussian kernel over statistics of the
text. Each partition sums its share of the normal equations, so the fit sees
every labelled row and moves only a matrix of fixed size. Isotonic calibration
turns the ridge score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import held_out, read_table, staged
from starmart.llm.stats import COUNTS, text_counts

FEATURES, WIDTH, RIDGE, SEED = 192, 0.35, 0.1, 7
STATISTICS = 10


def statistics(batch: pa.RecordBatch) -> np.ndarray:
    """Text counts as ten measures that mostly lie between 0 and 1."""
    c = {k: batch.column(k).to_numpy().astype(float) for k in COUNTS}
    words, chars, rows = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]) / 10, np.minimum(chars / words, 20) / 8, 3 * c["n_symbols"] / chars,
        c["n_repeat_words"] / words, c["n_dup_lines"] / rows, c["n_distinct_words"] / words,
        c["n_upper"] / chars, c["n_digits"] / chars, 3 * c["n_punctuation"] / chars,
        c["n_long_words"] / words], axis=1)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """A constant and random cosines whose products approximate a Gaussian kernel."""
    rng = np.random.default_rng(SEED)
    turn = rng.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / FEATURES) * np.cos(x @ turn + phase)])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        z = fourier_features(statistics(batch))
        total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
    if total.any():
        i, j = np.indices(total.shape)
        use = i <= j  # the matrix is symmetric
        yield pa.RecordBatch.from_arrays(
            [pa.array(i[use], pa.int32()), pa.array(j[use], pa.int32()), pa.array(total[use])], ["i", "j", "value"])


def fit_ridge(train: DataFrame) -> np.ndarray:
    """Ridge weights from text counts and a ``label`` of 0 or 1; zero without rows."""
    sums = train.mapInArrow(_sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    full = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, value in sums.collect():
        full[i, j] = value
    gram = np.triu(full[:, :-1]) + np.triu(full[:, :-1], 1).T
    return np.linalg.solve(gram + RIDGE * np.eye(FEATURES + 1), full[:, -1])


def isotonic(scores: np.ndarray, weights: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve nearest to the share of ones at ascending scores."""
    pools: list[list[float]] = []  # weight, ones, weighted score
    for s, w, one in zip(scores, weights, ones):
        pools.append([w, one, s * w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pool = np.array(pools).reshape(-1, 3)
    return pool[:, 2] / pool[:, 0], pool[:, 1] / pool[:, 0]


def score(counts: DataFrame, weights: np.ndarray, curve: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``counts`` with a ``score``: the ridge score, calibrated if a curve is given."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = fourier_features(statistics(batch)) @ weights
            if curve is not None:
                value = np.interp(value, *curve)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(apply, f"{kinds}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, learn=None) -> DataFrame:
    """``doc_id`` and a quality ``score`` from 0 to 1 for every whole text.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); the mean counts where an
    id is labelled more than once, and null ids or labels are left out.
    ``learn`` is a condition on ``doc_id`` for the rows to learn from. An empty
    or null text is scored as any other. Without any label, all scores are 0.5.
    """
    counts = staged(text_counts(docs, "doc_id"), "quality")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    train = counts.join(known, "doc_id")
    train = staged(train if learn is None else train.where(learn), "labelled")
    weights = fit_ridge(train)
    bins = score(train, weights).groupBy(F.round("score", 3).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).orderBy("at").collect()
    curve = isotonic(*np.array(bins, dtype=float).T) if bins else (np.zeros(1), np.full(1, 0.5))
    return score(counts, weights, curve).select("doc_id", "score")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, learned from two thirds of the labelled ones."""
    found = quality_scores(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out())
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
