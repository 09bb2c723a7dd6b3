"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from tests.compare import duck

from starmart.plans import approx
from starmart.plans.consultations import SETTLED_PAIRS_SQL


def test_daily_unique_reactors(spark, sf001):
    est = {(r.content_type, r.day): r.users_est
           for r in approx.approx_daily_unique_reactors(spark, sf001).collect()}
    exact = {(ct, d): n for ct, d, n in duck(sf001).sql(
        approx.EXACT_DAILY_UNIQUE_REACTORS_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2), (k, est[k], n)


def test_daily_active_reactors(spark, odd):
    est = {r.day: r.users_est for r in approx.approx_daily_active_reactors(spark, odd).collect()}
    exact = dict(duck(odd).sql(approx.EXACT_DAILY_ACTIVE_REACTORS_SQL).fetchall())
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.02 * n, (k, est[k], n)


def test_heavy_hitters(spark, sf001):
    got = {(r.content_type, r.content_id): r.views_est
           for r in approx.approx_heavy_hitter_content(spark, sf001).collect()}
    rows = duck(sf001).sql(approx.EXACT_CONTENT_VIEWS_SQL).fetchall()
    total = rows[0][3]
    exact = {(ct, cid): v for ct, cid, v, _ in rows}
    for key, v in exact.items():
        if v >= 0.01 * total:
            assert key in got
    for key, v in got.items():
        assert exact[key] >= 0.009 * total
        assert abs(v - exact[key]) <= 0.001 * total


def test_settled_price_quantiles(spark, odd):
    out = approx.approx_settled_price_quantiles(spark, odd).collect()
    prices = {}
    for pt, price in duck(odd).sql(
            f"SELECT payment_type, price FROM ({SETTLED_PAIRS_SQL}) WHERE price IS NOT NULL"
    ).fetchall():
        prices.setdefault(pt, []).append(price)
    assert {r.payment_type for r in out} == set(prices)
    for r in out:
        values = sorted(prices[r.payment_type])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.payment_type, q, v)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_daily_active_reactors_on_large_days(spark):
    """Days with hundreds of thousands of users, where the sketch really estimates.

    Each day's users repeat many times over, spread across many partitions,
    so partial sketches from every task are merged.
    """
    from pyspark.sql import functions as F

    days = 3
    users_per_day = [150_000, 400_000, 90_000]
    parts = []
    for d, n in enumerate(users_per_day):
        parts.append(spark.range(4 * n, numPartitions=16).select(
            F.col("id").alias("id"),
            (F.col("id") % n * 1_000_003 + d).alias("user_id"),
            F.lit("article").alias("content_type"),
            F.lit(1).cast("bigint").alias("content_id"),
            F.lit("view").alias("action"),
            (F.lit(f"2024-01-1{d} 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(secs=F.col("id") % 86_000)).alias("updated_at")))
    reactions = parts[0]
    for p in parts[1:]:
        reactions = reactions.unionByName(p)
    est = {r.day.day - 10: r.users_est
           for r in approx.build_approx_daily_active_reactors({"reactions": reactions}).collect()}
    assert sorted(est) == list(range(days))
    for d, n in enumerate(users_per_day):
        assert abs(est[d] - n) <= 0.02 * n, (d, est[d], n)
