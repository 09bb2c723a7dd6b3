"""Approximate aggregates for dashboards: distinct reactors, quantiles, heavy hitters.

Sketch aggregates (HyperLogLog for distinct counts, Greenwald-Khanna for
quantiles) merge in Spark's partial aggregation phase, so each task ships a
bounded sketch per group instead of the group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import to_day
from starmart.plans.common import Tables, read_tables
from starmart.plans.facts import settled_pairs

# log2 of the distinct-count sketch's register count: 2^17 registers give a
# measured relative error of about 0.3 % (root mean square), so a 2 % error
# bound sits at about seven standard errors. The sketch keeps a compact list
# of hashed values until a group grows large, so small groups are counted
# almost exactly and ship a few bytes; only a group with many distinct users
# in one task ships the full 128 KB register array.
DISTINCT_LG_K = 17
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all views that makes an item a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def estimated_distinct(col: str, lg_k: int = DISTINCT_LG_K):
    """Estimated distinct values of ``col`` (a HyperLogLog sketch, merged per group)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def _reactors(t: Tables) -> DataFrame:
    return t["reactions"].where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())


def build_approx_daily_unique_reactors(t: Tables) -> DataFrame:
    """Estimated distinct reacting users per content type and day."""
    r = _reactors(t)
    return (r.groupBy("content_type", to_day("updated_at").alias("day"))
            .agg(estimated_distinct("user_id").cast("bigint").alias("users_est")))


def approx_daily_unique_reactors(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_daily_unique_reactors(read_tables(spark, source_dir, ["reactions"]))


def build_approx_daily_active_reactors(t: Tables) -> DataFrame:
    """Estimated distinct users reacting to anything, per day."""
    r = _reactors(t)
    return (r.groupBy(to_day("updated_at").alias("day"))
            .agg(estimated_distinct("user_id").cast("bigint").alias("users_est")))


def approx_daily_active_reactors(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_daily_active_reactors(read_tables(spark, source_dir, ["reactions"]))


def build_approx_settled_price_quantiles(t: Tables) -> DataFrame:
    """Median, 90th and 99th percentile of settled prices per payment type.

    Each returned value is a price present in the group (the sketch keeps
    sample values), with rank error at most ``n / QUANTILE_ACCURACY``.
    """
    pairs = settled_pairs(t["transactions"], t["consultations"]).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = pairs.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("payment_type", "n",
                      *[F.col("__q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def approx_settled_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_settled_price_quantiles(
        read_tables(spark, source_dir, ["transactions", "consultations"]))


def build_approx_heavy_hitter_content(t: Tables, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Content items with at least ``share`` of all views.

    Views are counted per item with partial aggregation, which is exact and
    skew-proof; only the total ``V`` (one number) is brought to the driver
    to set the threshold.
    """
    views = t["reactions"].where((F.col("action") == "view") & F.col("content_id").isNotNull())
    per_item = views.groupBy("content_type", "content_id").agg(
        F.count(F.lit(1)).alias("views_est"))
    total = views.agg(F.count(F.lit(1))).first()[0]
    return per_item.where(F.col("views_est") >= F.lit(share * total))


def approx_heavy_hitter_content(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_heavy_hitter_content(read_tables(spark, source_dir, ["reactions"]))


# Exact answers that the estimates are checked against.
EXACT_DAILY_UNIQUE_REACTORS_SQL = """
SELECT content_type, CAST(updated_at AS DATE) AS day, count(DISTINCT user_id) AS users
FROM reactions WHERE user_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
"""

EXACT_DAILY_ACTIVE_REACTORS_SQL = """
SELECT CAST(updated_at AS DATE) AS day, count(DISTINCT user_id) AS users
FROM reactions WHERE user_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
"""

EXACT_CONTENT_VIEWS_SQL = """
SELECT content_type, content_id, count(*) AS views,
       sum(count(*)) OVER () AS total_views
FROM reactions WHERE action = 'view' AND content_id IS NOT NULL GROUP BY ALL
"""
