"""Benchmark items inside documents against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import benchmarks
from tests.llm.test_jobs import table


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str]) -> list[str]:
    """A word or two neighbours changed, left out or added."""
    at = rng.randrange(len(text))
    return [*text[:at], *words(rng, rng.randint(0, 2)), *text[at + rng.randint(0, 2) :]]


def runs(text: list[str]) -> Counter:
    return Counter(tuple(text[k : k + 5]) for k in range(len(text) - 4))


def best_similarity(text: list[str], item: list[str], weight: dict) -> float:
    """The most that any window as long as the item has in common with it."""
    own, best = runs(item), 0.0
    if own.keys().isdisjoint(runs(text)):
        return best
    other = sum(weight[r] * n for r, n in own.items()) / own.total()
    for k in range(max(1, len(text) - len(item) + 1)):
        window = runs(text[k : k + len(item)])
        if window & own:
            shared, every = (sum(weight.get(r, other) * n if r in own else other * n for r, n in x.items())
                             for x in (window & own, window | own))
            best = max(best, shared / every)
    return best


@pytest.mark.parametrize("size", [benchmarks.PASS_BYTES, 20_000])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, size):
    """In one search and in several, with items of all lengths, some of which share a long part."""
    monkeypatch.setattr(benchmarks, "PASS_BYTES", size)
    rng = random.Random(5)
    stem = words(rng, 12)
    items = [(stem if k % 5 == 0 else []) + words(rng, rng.randint(13, 60)) for k in range(120)]
    texts = {k: words(rng, 80) for k in range(40)}
    for k, item in enumerate(items):
        texts[100 + k] = [*words(rng, 30), *edited(rng, item), *words(rng, 30)]
    weight = {r: 1 / n for r, n in Counter(r for item in items for r in runs(item)).items()}
    want = {(k, j): s for k, text in texts.items() for j, item in enumerate(items)
            if (s := best_similarity(text, item, weight)) >= 0.8}
    docs = table(spark, {k: " ".join(t) for k, t in texts.items()})
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmarks.benchmark_leaks(docs, benchmark).collect()}
    assert len(want) > 25 and found == pytest.approx(want, abs=1e-6)
    kept = {r.doc_id for r in benchmarks.drop_leaking_documents(docs, benchmark).collect()}
    assert kept == set(texts) - {k for k, _ in want}


@pytest.mark.parametrize("size", [benchmarks.PASS_BYTES, 500])
def test_items_under_five_words(spark, monkeypatch, size):
    monkeypatch.setattr(benchmarks, "PASS_BYTES", size)
    items = [(1, "Blue whale"), (2, "four words are here"), (3, "whale"), (4, " "), (5, "Blue  whale")]
    docs = table(spark, {1: "a blue whale swims", 2: "four words are\nhere", 3: "first\n  Blue whale \nlast",
                         4: "blue", 5: "four words are here", 6: None, 7: "x\nwhale"})
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in benchmarks.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 1, 2), (1, 5, 1, 2), (1, 3, 2, 1), (2, 2, 0, 4), (3, 1, 1, 2), (3, 5, 1, 2), (3, 3, 2, 1),
                     (5, 2, 0, 4), (7, 3, 1, 1)}
    # Inside a sentence so short a phrase is no reason to drop a document.
    assert {r.doc_id for r in benchmarks.drop_leaking_documents(docs, benchmark).collect()} == {1, 2, 4, 6}


def test_lookups_return_few_items_and_all_within_the_radius():
    rng = random.Random(6)
    items = [" ".join(words(rng, rng.randint(13, 60))).encode() for _ in range(5000)]
    index = benchmarks.ItemIndex(list(range(5000)), items)
    size = np.diff(index.bounds)
    for k in range(0, 5000, 100):
        near = index.prints[k] ^ np.uint64(sum(1 << b for b in rng.sample(range(64), 12)))
        every = np.flatnonzero((np.bitwise_count(index.prints ^ near) <= benchmarks.RADIUS) & (size == size[k]))
        assert index.candidates(near, int(size[k])).tolist() == every.tolist() and k in every
