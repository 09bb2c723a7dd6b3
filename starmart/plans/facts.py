"""Fact builders of the daily load.

Dense daily facts (articles, music, stories, posts) give every entity one row
for the business day, zero when idle. Consultation facts give one row per
doctor or user active that day. Spend and rating facts cover all history and
are re-emitted on every run.

Rules shared by all facts:

* A reaction counts once per id; re-delivered copies are identical.
* Soft-deleted reactions count; rows with a null time or null key drop out.
* A valid consultation has status exactly 'done', 'active' or 'incoming'.
* Settled spend tests the *consultation's* payment status, not the
  transaction's own status: a failed attempt on a settled consultation counts.
* "Latest" means greatest timestamp, ties broken by greatest id. In the spend
  and rating facts a null timestamp ranks after every timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DEFAULT_RUN_TS, date_to_string, in_day, run_dates
from starmart.operators.aggregates import latest_order, summarize_with_latest
from starmart.operators.filters import SETTLED_PAYMENT_STATUS, valid_consultations
from starmart.operators.project import stamp_run
from starmart.operators.shapes import daily_activity, day_events
from starmart.plans.common import Tables, read_tables


def _engagement_fact(entities: DataFrame, reactions: DataFrame, content_type: str,
                     key: str, run_ts, with_views: bool = True) -> DataFrame:
    rd = run_dates(run_ts)
    events = day_events(reactions, rd.business_day, content_type)
    measures = {"total_like": F.col("action") == "like"}
    if with_views:
        measures["view_count"] = F.col("action") == "view"
    fact = daily_activity(entities, key, events, measures)
    return stamp_run(fact, {
        "upload_at": date_to_string(F.lit(str(rd.run_date)).cast("date")),
        "updated_at": date_to_string(F.lit(str(rd.business_day)).cast("date")),
    })


def build_fact_article_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every article with yesterday's like and view counts."""
    return _engagement_fact(t["articles"], t["reactions"], "article", "article_id", run_ts)


def build_fact_music_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every music track with yesterday's like and view counts."""
    return _engagement_fact(t["musics"], t["reactions"], "music", "music_id", run_ts)


def build_fact_story_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every story with yesterday's like and view counts."""
    return _engagement_fact(t["stories"], t["reactions"], "story", "story_id", run_ts)


def build_fact_post_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every post with yesterday's like count; post views are not counted."""
    return _engagement_fact(t["posts"], t["reactions"], "post", "post_id", run_ts,
                            with_views=False)


def consultations_on_day(consultations: DataFrame, day: dt.date) -> DataFrame:
    """Valid consultations last updated on ``day``."""
    return valid_consultations(consultations).where(in_day("updated_at", day))


def _consultation_fact(consultations: DataFrame, run_ts, key: str, other: str) -> DataFrame:
    rd = run_dates(run_ts)
    rows = consultations_on_day(consultations, rd.business_day)
    fact = summarize_with_latest(
        rows, [key],
        measures={"total_consultation": F.count(F.lit(1))},
        order=latest_order("updated_at", "id", null_wins=False),
        carry={"id": "id", other: other, "updated_at": "updated_at"},
    )
    fact = stamp_run(fact, {"uploaded_at": rd.run_ts_col})
    return fact.select("id", "doctor_id", "user_id", "total_consultation", "updated_at",
                       "uploaded_at")


def build_fact_consultation_doctor_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per doctor: yesterday's valid consultations and the latest one's id, user, time."""
    return _consultation_fact(t["consultations"], run_ts, "doctor_id", "user_id")


def build_fact_consultation_user_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per user: yesterday's valid consultations and the latest one's id, doctor, time."""
    return _consultation_fact(t["consultations"], run_ts, "user_id", "doctor_id")


def settled_pairs(transactions: DataFrame, consultations: DataFrame) -> DataFrame:
    """Transactions paired with their valid, settled consultation.

    Output columns: ``transaction_id, consultation_id, price, payment_type,
    bank, t_status, t_updated_at, doctor_id, user_id``. Transactions with a
    null or unmatched consultation id drop out. The transaction's own status
    is carried but not tested.
    """
    c = (valid_consultations(consultations)
         .where(F.col("payment_status") == SETTLED_PAYMENT_STATUS)
         .select(F.col("id").alias("c_id"), "doctor_id", "user_id"))
    tr = transactions.select(
        F.col("id").alias("transaction_id"), "consultation_id", "price", "payment_type",
        "bank", F.col("status").alias("t_status"), F.col("updated_at").alias("t_updated_at"))
    return tr.join(c, tr["consultation_id"] == c["c_id"], "inner").drop("c_id")


def build_fact_transaction_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per user: all-time settled spend with the latest such transaction."""
    pairs = settled_pairs(t["transactions"], t["consultations"])
    fact = summarize_with_latest(
        pairs, ["user_id"],
        measures={"total_amount": F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)")},
        order=latest_order("t_updated_at", "transaction_id", null_wins=True),
        carry={"consultation_id": "consultation_id", "doctor_id": "doctor_id",
               "updated_at": "t_updated_at"},
    )
    return fact.select("consultation_id", "doctor_id", "user_id", "total_amount", "updated_at")


def build_fact_rating_fix(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per doctor: all-time mean rating with the latest rating's id, user, time."""
    rd = run_dates(run_ts)
    fact = summarize_with_latest(
        t["ratings"], ["doctor_id"],
        measures={"avg_rating": F.avg("rate").cast("double")},
        order=latest_order("updated_at", "id", null_wins=True),
        carry={"id": "id", "user_id": "user_id", "updated_at": "updated_at"},
    )
    fact = stamp_run(fact, {"uploaded_at": rd.run_ts_col})
    return fact.select("id", "user_id", "doctor_id", "avg_rating", "updated_at", "uploaded_at")


# Fact table name -> (builder, source tables it reads).
FACTS = {
    "fact_article_fix": (build_fact_article_fix, ("articles", "reactions")),
    "fact_music_fix": (build_fact_music_fix, ("musics", "reactions")),
    "fact_story_fix": (build_fact_story_fix, ("stories", "reactions")),
    "fact_post_fix": (build_fact_post_fix, ("posts", "reactions")),
    "fact_consultation_doctor_fix": (build_fact_consultation_doctor_fix, ("consultations",)),
    "fact_consultation_user_fix": (build_fact_consultation_user_fix, ("consultations",)),
    "fact_transaction_fix": (build_fact_transaction_fix, ("transactions", "consultations")),
    "fact_rating_fix": (build_fact_rating_fix, ("ratings",)),
}


def fact_article_fix(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_article_fix for ``run_ts`` from the source tables under ``source_dir``."""
    return build_fact_article_fix(read_tables(spark, source_dir, ["articles", "reactions"]), run_ts)


def fact_music_fix(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_music_fix for ``run_ts`` from the source tables under ``source_dir``."""
    return build_fact_music_fix(read_tables(spark, source_dir, ["musics", "reactions"]), run_ts)


def fact_story_fix(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_story_fix for ``run_ts`` from the source tables under ``source_dir``."""
    return build_fact_story_fix(read_tables(spark, source_dir, ["stories", "reactions"]), run_ts)


def fact_post_fix(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_post_fix for ``run_ts`` from the source tables under ``source_dir``."""
    return build_fact_post_fix(read_tables(spark, source_dir, ["posts", "reactions"]), run_ts)


def fact_consultation_doctor_fix(spark: SparkSession, source_dir: str,
                                 run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_consultation_doctor_fix for ``run_ts``."""
    return build_fact_consultation_doctor_fix(
        read_tables(spark, source_dir, ["consultations"]), run_ts)


def fact_consultation_user_fix(spark: SparkSession, source_dir: str,
                               run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_consultation_user_fix for ``run_ts``."""
    return build_fact_consultation_user_fix(
        read_tables(spark, source_dir, ["consultations"]), run_ts)


def fact_transaction_fix(spark: SparkSession, source_dir: str,
                         run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_transaction_fix over all history."""
    return build_fact_transaction_fix(
        read_tables(spark, source_dir, ["transactions", "consultations"]), run_ts)


def fact_rating_fix(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """fact_rating_fix over all history, stamped with ``run_ts``."""
    return build_fact_rating_fix(read_tables(spark, source_dir, ["ratings"]), run_ts)


# Check SQL (DuckDB) of the facts for the default run: run date R and
# business day D, over views named as the sources.
_RD = run_dates(DEFAULT_RUN_TS)
_D, _D1 = _RD.business_day, _RD.business_day + dt.timedelta(days=1)
_TS = _RD.run_ts.isoformat(sep=" ")


def engagement_fact_sql(table: str, ctype: str, key: str, views: bool,
                        run_ts=DEFAULT_RUN_TS) -> str:
    """Check SQL of a dense engagement fact for the run at ``run_ts``."""
    rd = run_dates(run_ts)
    d, d1, r = rd.business_day, rd.business_day + dt.timedelta(days=1), rd.run_date
    view_cols = ", COALESCE(c.view_count, 0) AS view_count" if views else ""
    view_agg = ", count(*) FILTER (WHERE action = 'view') AS view_count" if views else ""
    return f"""
WITH r AS (
  SELECT DISTINCT id, content_id, action FROM reactions
  WHERE content_type = '{ctype}' AND content_id IS NOT NULL
    AND updated_at >= TIMESTAMP '{d} 00:00:00' AND updated_at < TIMESTAMP '{d1} 00:00:00'
), c AS (
  SELECT content_id, count(*) FILTER (WHERE action = 'like') AS total_like{view_agg}
  FROM r GROUP BY content_id
), s AS (SELECT DISTINCT id FROM {table})
SELECT s.id AS {key}, COALESCE(c.total_like, 0) AS total_like{view_cols},
       '{r}' AS upload_at, '{d}' AS updated_at
FROM s LEFT JOIN c ON s.id = c.content_id
"""


FACT_ARTICLE_FIX_SQL = engagement_fact_sql("articles", "article", "article_id", True)
FACT_MUSIC_FIX_SQL = engagement_fact_sql("musics", "music", "music_id", True)
FACT_STORY_FIX_SQL = engagement_fact_sql("stories", "story", "story_id", True)
FACT_POST_FIX_SQL = engagement_fact_sql("posts", "post", "post_id", False)


def _consultation_sql(key: str) -> str:
    return f"""
WITH v AS (
  SELECT * FROM consultations
  WHERE status IN ('done', 'active', 'incoming') AND {key} IS NOT NULL
    AND updated_at >= TIMESTAMP '{_D} 00:00:00' AND updated_at < TIMESTAMP '{_D1} 00:00:00'
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY {key}) AS total_consultation,
         row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, id DESC) AS rn
  FROM v
)
SELECT id, doctor_id, user_id, total_consultation, updated_at,
       TIMESTAMP '{_TS}' AS uploaded_at
FROM ranked WHERE rn = 1
"""


FACT_CONSULTATION_DOCTOR_FIX_SQL = _consultation_sql("doctor_id")
FACT_CONSULTATION_USER_FIX_SQL = _consultation_sql("user_id")

FACT_TRANSACTION_FIX_SQL = """
WITH p AS (
  SELECT t.id AS tid, t.consultation_id, t.price, t.updated_at AS t_updated_at,
         c.doctor_id, c.user_id
  FROM transactions t JOIN consultations c ON t.consultation_id = c.id
  WHERE c.status IN ('done', 'active', 'incoming') AND c.payment_status = 'settlement'
    AND c.user_id IS NOT NULL
), ranked AS (
  SELECT *, CAST(COALESCE(sum(price) OVER (PARTITION BY user_id), 0) AS DECIMAL(38,2))
              AS total_amount,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY t_updated_at DESC NULLS FIRST, tid DESC) AS rn
  FROM p
)
SELECT consultation_id, doctor_id, user_id, total_amount, t_updated_at AS updated_at
FROM ranked WHERE rn = 1
"""

FACT_RATING_FIX_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(avg(rate) OVER (PARTITION BY doctor_id) AS DOUBLE) AS avg_rating,
         row_number() OVER (PARTITION BY doctor_id
                            ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
  FROM ratings WHERE doctor_id IS NOT NULL
)
SELECT id, user_id, doctor_id, avg_rating, updated_at, TIMESTAMP '{_TS}' AS uploaded_at
FROM ranked WHERE rn = 1
"""
