"""What users do after they meet a content item: book a consultation, or move to the next item."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.aggregates import once_per_id
from starmart.operators.asof import asof_latest
from starmart.operators.filters import SETTLED_PAYMENT_STATUS, is_valid_consultation
from starmart.operators.windows import top_n_per_group
from starmart.plans.common import read_tables
from starmart.schemas import CONTENT_TABLES

ITEM = ["content_type", "content_id"]


def attribute_consultations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Bookings, patients and settled revenue per content item.

    A consultation is credited to the item its user last reacted to at or
    before booking. Consultations without an earlier reaction share one row with
    a null item, so bookings add up to all consultations that have a user.
    Revenue follows the spend fact: payments of valid, settled consultations.
    """
    reactions = t["reactions"].where(F.col("content_id").isNotNull()).select(
        "id", "user_id", *ITEM, "updated_at")
    booked = t["consultations"].where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("consultation_id"), "user_id", "created_at",
        (is_valid_consultation() & (F.col("payment_status") == SETTLED_PAYMENT_STATUS)).alias("settled"))
    paid = t["transactions"].groupBy("consultation_id").agg(F.sum("price").alias("paid"))
    credited = asof_latest(booked, reactions, ["user_id"], "created_at", "updated_at", "id", ITEM)
    return (credited.join(paid, "consultation_id", "left")
            .groupBy(*(F.col(f"match.{c}").alias(c) for c in ITEM)).agg(
                F.count(F.lit(1)).alias("bookings"),
                F.count_distinct("user_id").alias("patients"),
                F.coalesce(F.sum(F.when(F.col("settled"), F.col("paid"))), F.lit(0))
                .cast("decimal(38,2)").alias("revenue")))


def content_revenue_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content attribution of the consultations under ``source_dir``."""
    return attribute_consultations(
        read_tables(spark, source_dir, ["reactions", "consultations", "transactions"]))


CONTENT_REVENUE_ATTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT id, user_id, content_type, content_id, updated_at FROM reactions
           WHERE content_id IS NOT NULL AND updated_at IS NOT NULL),
m AS (SELECT c.id, c.user_id, r.content_type, r.content_id,
             c.status IN ('done', 'active', 'incoming') AND c.payment_status = 'settlement' AS settled
      FROM consultations c LEFT JOIN r ON r.user_id = c.user_id AND r.updated_at <= c.created_at
      WHERE c.user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.updated_at DESC NULLS LAST, r.id DESC) = 1),
p AS (SELECT consultation_id, sum(price) AS paid FROM transactions GROUP BY consultation_id)
SELECT content_type, content_id, count(*) AS bookings, count(DISTINCT user_id) AS patients,
       CAST(COALESCE(sum(paid) FILTER (WHERE settled), 0) AS DECIMAL(38,2)) AS revenue
FROM m LEFT JOIN p ON p.consultation_id = m.id GROUP BY content_type, content_id
"""


def recommend_next_items(t: Mapping[str, DataFrame], count: int = 10) -> DataFrame:
    """For each content item, the ``count`` items that most users turned to right after it.

    A user moves from one item to another when a reaction to the first is
    directly followed by one to the second. Reactions are ordered within a
    user's clock hour; the last item of an hour is then linked to the first of
    the user's next active hour, so no task orders all reactions of a busy user.
    """
    existing = reduce(DataFrame.unionByName, (
        t[table].select(F.lit(kind).alias("content_type"), F.col("id").alias("content_id"))
        for kind, table in CONTENT_TABLES.items()))
    item = F.struct(*ITEM)
    steps = (once_per_id(t["reactions"].where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
                         .select("id", "user_id", *ITEM, "updated_at"))
             .join(existing, ITEM, "left_semi")
             .select("user_id", "id", "updated_at", item.alias("item"),
                     F.date_trunc("hour", "updated_at").alias("hour")))
    within = Window.partitionBy("user_id", "hour").orderBy("updated_at", "id")
    inside = steps.select("user_id", "item", F.lead("item").over(within).alias("next"))
    at = F.struct("updated_at", "id")
    hours = steps.groupBy("user_id", "hour").agg(
        F.min_by("item", at).alias("first"), F.max_by("item", at).alias("item"))
    across = hours.select("user_id", "item", F.lead("first").over(
        Window.partitionBy("user_id").orderBy("hour")).alias("next"))
    moves = inside.unionByName(across).where(F.col("item") != F.col("next")).distinct()
    users = moves.groupBy("item", "next").agg(F.count(F.lit(1)).alias("users")).select(
        "item.*", F.col("next.content_type").alias("next_content_type"),
        F.col("next.content_id").alias("next_content_id"), "users")
    ranked = top_n_per_group(
        users, ITEM, [F.desc("users"), F.asc("next_content_type"), F.asc("next_content_id")], count)
    return ranked.select(*ITEM, "rank", "next_content_type", "next_content_id", "users")


def next_content_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most common next items of every content item under ``source_dir``."""
    return recommend_next_items(read_tables(spark, source_dir, ["reactions", *CONTENT_TABLES.values()]))


NEXT_CONTENT_RECOMMENDATIONS_SQL = """
WITH items AS (SELECT 'article' AS content_type, id AS content_id FROM articles
               UNION SELECT 'music', id FROM musics UNION SELECT 'story', id FROM stories
               UNION SELECT 'post', id FROM posts),
r AS (SELECT DISTINCT id, user_id, content_type, content_id, updated_at
      FROM reactions JOIN items USING (content_type, content_id)
      WHERE user_id IS NOT NULL AND updated_at IS NOT NULL),
m AS (SELECT user_id, content_type, content_id, lead(content_type) OVER w AS next_content_type,
             lead(content_id) OVER w AS next_content_id
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, id)),
u AS (SELECT content_type, content_id, next_content_type, next_content_id, count(DISTINCT user_id) AS users
      FROM m WHERE next_content_id IS NOT NULL
        AND (content_type, content_id) <> (next_content_type, next_content_id) GROUP BY ALL)
SELECT content_type, content_id, row_number() OVER (
         PARTITION BY content_type, content_id
         ORDER BY users DESC, next_content_type, next_content_id) AS rank,
       next_content_type, next_content_id, users
FROM u QUALIFY rank <= 10
"""
