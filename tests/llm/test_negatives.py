"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from starmart.llm import negatives


def plain_search(rows: list, every: int) -> set:
    whole = {}
    for k, label, v in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])),
                              key=lambda r: (r[0], r[1], [math.floor(256 * x) for x in r[2]])):
        whole.setdefault(k, (label, [math.floor(256 * x) for x in v]))
    found = set()
    for k, (label, v) in whole.items():
        if k % every:
            continue
        scores = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, (other, w) in whole.items() if j != k)
        for top, positive, _ in [x for x in scores if x[2] == label][:5]:
            near = [(j, -s) for s, j, other in scores if other != label and -30 * top <= -100 * s <= -90 * top][:10]
            found |= {(k, positive, rank, j, -top, s) for rank, (j, s) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size", [7, 4096])
def test_equals_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", size)
    monkeypatch.setattr(negatives, "CANDIDATE_ROWS", 3 * size)
    rng = random.Random(2)
    rows = [(k, rng.randrange(3), [rng.gauss(0.1, 0.2) for _ in range(6)]) for k in range(150)]
    rows += [(200 + k, k % 2, [0.25] * 6) for k in range(40)]  # ties
    rows += [(300, None, [0.1] * 6), (301, 1, None), (302, 1, [0.1, None]), (303, 1, [math.nan] * 6), (304, 0, [math.inf] * 6),
             (305, 1, [0.5, 0.5]), (306, 2, []), (10, 0, [0.3] * 6), rows[20], (None, 1, [0.1] * 6)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, label int, embedding array<float>, row string, `a.b-c` string")
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]  # as single-precision numbers
    found = {tuple(r) for r in negatives.hard_negatives(table, "vec_id % 10 = 0").collect()}
    assert found == plain_search(rows, 10) and len(found) > 300
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for shape in ((1, 5, 1), (33, 64, 71), (130, 65, 257), (64, 200, 40)):
        a, b = rng.integers(-(1 << 40), 1 << 40, shape[:2]), rng.integers(-(1 << 40), 1 << 40, shape[1:])
        assert np.array_equal(negatives.multiply(a, b), a @ b)
