"""Near duplicates by shingle similarity, against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import minhash
from starmart.llm.graph import local_components
from tests.llm.test_jobs import DOCUMENTS, prose


def edited(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("xyz", k=5)) if rng.random() < share else w for w in text.split())


def brute_force(texts: dict, size: int) -> dict:
    """The smallest id that each text reaches, from all pairs of shingle sets."""
    sets = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        sets[k] = set(runs or ([" ".join(words)] if words else []))
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            near = [b for b, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)]
            low = min([group[a], *(group[b] for b in near)])
            changed, group[a] = changed or low < group[a], low
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


@pytest.fixture(scope="module")
def texts():
    made = {0: "", 1: None, 2: "One", 3: "one", 4: "two", 5: " \t\n", 6: "one two", 7: "One  TWO\n"}
    for k in range(12):
        base = prose(50 + k, 30 + 25 * k)
        for n in range(9):  # on both sides of the limit
            made[100 + 10 * k + n] = edited(base, 1000 * k + n, n * 0.012)
        made[500 + k] = base.upper()
    return made


@pytest.mark.parametrize("block", [1_000_000, 1500])  # 1500: clusters in several blocks
def test_equals_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in
                 minhash.near_duplicates(docs, size).collect()}
        assert found == brute_force(texts, size)


def test_keys_are_shared_within_the_guaranteed_distance():
    rng = np.random.default_rng(5)
    size, most = minhash.CHUNKS * minhash.CHUNK, minhash.CHUNKS * (minhash.ERRORS + 1) - 1
    for _ in range(200):
        one = rng.integers(0, 1 << 16, size, dtype=np.uint16)
        two = one.copy()
        two[rng.choice(size, most, replace=False)] += np.uint16(1)
        keys = minhash.chunk_keys(np.stack([one, two]))
        assert len(np.intersect1d(keys[0], keys[1]))


def test_odd_rows(spark):
    text = prose(1, 80)
    rows = [(1, text, None, None, None, "x", "y", "z")] * 2 + [(None, text, "en", "s", 1, None, None, None)] + [
        (None, None, None, None, None, None, None, None), (2, "a " * 60_000, "en", "s", 1, "x", "y", "z"),
        (3, "x" * 400_000, "en", "s", 1, "x", "y", "z"), (1, prose(2, 70), "en", "s", 1, "x", "y", "z")]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumnRenamed("row", "meta.url")
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 76, 1, False), (1, 66, 1, True), (1, 76, 1, True), (1, 76, 1, True), (2, 1, 2, True),
        (3, 1, 3, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_chance_keys_do_not_chain_unrelated_sets(spark):
    rng = np.random.default_rng(8)
    rows = rng.integers(0, 1 << 16, (60, minhash.CHUNKS * minhash.CHUNK), dtype=np.uint16)
    rows[:, : minhash.CHUNK] = rows[0, : minhash.CHUNK]  # all share an index key
    rows[40:, :90] = rows[20:40, :90]  # and some are near each other
    found = spark.createDataFrame([(k, 9, bytearray(row.tobytes())) for k, row in enumerate(rows)],
                                  "set_id long, n_shingles long, signature binary")
    links = {(r.node, r.root) for r in minhash.clusters(found).collect()}
    assert links == {(k, k - 20) for k in range(40, 60)}


def test_near_signatures_connect_like_all_pairs():
    rng = np.random.default_rng(9)
    bases = rng.integers(0, 1 << 16, (9, minhash.CHUNKS * minhash.CHUNK), dtype=np.uint16)
    rows = bases[rng.integers(0, 9, 300)]
    rows = np.where(rng.random(rows.shape) < 0.24, rng.integers(0, 1 << 16, rows.shape, dtype=np.uint16), rows)
    group = np.sort(rng.integers(0, 40, 300))
    near = (rows[:, None] == rows[None]).sum(axis=2) >= minhash.NEAR
    i, j = np.nonzero(near & (group[:, None] == group[None]))
    a, b = minhash.near_signatures(group, rows)
    assert near[a, b].all() and (group[a] == group[b]).all()
    assert np.array_equal(local_components(300, a, b), local_components(300, i, j))
