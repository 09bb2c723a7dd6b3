"""Consultation, payment and revenue analytics.

Valid consultations have status exactly 'done', 'active' or 'incoming'.
Settled revenue comes from transactions paired with a valid consultation
whose *consultation* payment status is exactly 'settlement'; the
transaction's own status is not tested (see
:func:`starmart.plans.facts.settled_pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import safe_ratio
from starmart.functions.dates import month_start, to_day
from starmart.operators.aggregates import (
    exact_median,
    latest_order,
    latest_row,
    summarize_with_latest,
)
from starmart.operators.filters import SETTLED_PAYMENT_STATUS, valid_consultations
from starmart.plans.common import Tables, read_tables
from starmart.plans.facts import settled_pairs

MONEY = "decimal(38,2)"


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def build_doctor_daily_consultations_series(t: Tables) -> DataFrame:
    """Per doctor and day of last update, valid consultations and the latest one's id."""
    rows = valid_consultations(t["consultations"]).where(F.col("updated_at").isNotNull())
    rows = rows.withColumn("day", to_day("updated_at"))
    out = summarize_with_latest(
        rows, ["doctor_id", "day"],
        measures={"total_consultation": F.count(F.lit(1)),
                  "distinct_users": F.count_distinct("user_id")},
        order=latest_order("updated_at", "id", null_wins=False),
        carry={"latest_id": "id"})
    return out


def doctor_daily_consultations_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_daily_consultations_series(read_tables(spark, source_dir, ["consultations"]))


DOCTOR_DAILY_CONSULTATIONS_SERIES_SQL = """
WITH v AS (SELECT *, CAST(updated_at AS DATE) AS day FROM consultations
           WHERE status IN ('done', 'active', 'incoming') AND updated_at IS NOT NULL
             AND doctor_id IS NOT NULL)
SELECT doctor_id, day, count(*) AS total_consultation,
       count(DISTINCT user_id) AS distinct_users,
       arg_max(id, (updated_at, id)) AS latest_id
FROM v GROUP BY doctor_id, day
"""


def build_consultation_status_daily(t: Tables) -> DataFrame:
    """Per creation day, consultations by raw status and payment status (nulls kept)."""
    c = t["consultations"]
    return (c.groupBy(to_day("created_at").alias("day"), "status", "payment_status")
            .agg(F.count(F.lit(1)).alias("consultations")))


def consultation_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_consultation_status_daily(read_tables(spark, source_dir, ["consultations"]))


CONSULTATION_STATUS_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, status, payment_status, count(*) AS consultations
FROM consultations GROUP BY ALL
"""


def build_doctor_settled_revenue(t: Tables) -> DataFrame:
    """Per doctor, all-time settled revenue, consultations behind it and transactions."""
    pairs = settled_pairs(t["transactions"], t["consultations"]).where(
        F.col("doctor_id").isNotNull())
    return pairs.groupBy("doctor_id").agg(
        _money_sum("price").alias("revenue"),
        F.count_distinct("consultation_id").alias("consultations"),
        F.count(F.lit(1)).alias("transactions"))


def doctor_settled_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_settled_revenue(
        read_tables(spark, source_dir, ["transactions", "consultations"]))


SETTLED_PAIRS_SQL = """
SELECT t.id AS transaction_id, t.consultation_id, t.price, t.payment_type, t.bank,
       t.status AS t_status, t.updated_at AS t_updated_at, c.doctor_id, c.user_id
FROM transactions t JOIN consultations c ON t.consultation_id = c.id
WHERE c.status IN ('done', 'active', 'incoming') AND c.payment_status = 'settlement'
"""

DOCTOR_SETTLED_REVENUE_SQL = f"""
WITH p AS ({SETTLED_PAIRS_SQL})
SELECT doctor_id, CAST(COALESCE(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT consultation_id) AS consultations, count(*) AS transactions
FROM p WHERE doctor_id IS NOT NULL GROUP BY doctor_id
"""


def build_payment_status_mismatch(t: Tables) -> DataFrame:
    """Transactions whose own status disagrees with their consultation's payment status.

    A pair mismatches when exactly one of the two equals 'settlement'; null
    counts as not settled.
    """
    c = t["consultations"].select(F.col("id").alias("c_id"), "payment_status")
    tr = t["transactions"].select(F.col("id").alias("transaction_id"), "consultation_id",
                                  F.col("status").alias("transaction_status"), "price")
    pairs = tr.join(c, tr["consultation_id"] == c["c_id"], "inner")
    t_settled = F.coalesce(F.col("transaction_status") == SETTLED_PAYMENT_STATUS, F.lit(False))
    c_settled = F.coalesce(F.col("payment_status") == SETTLED_PAYMENT_STATUS, F.lit(False))
    return pairs.where(t_settled != c_settled).select(
        "transaction_id", "consultation_id", "transaction_status", "payment_status", "price")


def payment_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_payment_status_mismatch(
        read_tables(spark, source_dir, ["transactions", "consultations"]))


PAYMENT_STATUS_MISMATCH_SQL = """
SELECT t.id AS transaction_id, t.consultation_id, t.status AS transaction_status,
       c.payment_status, t.price
FROM transactions t JOIN consultations c ON t.consultation_id = c.id
WHERE COALESCE(t.status = 'settlement', false) <> COALESCE(c.payment_status = 'settlement', false)
"""


def build_consultation_payment_attempts(t: Tables) -> DataFrame:
    """Per consultation id: attempts, settled attempts, first and last attempt, last status."""
    tr = t["transactions"].where(F.col("consultation_id").isNotNull())
    out = summarize_with_latest(
        tr, ["consultation_id"],
        measures={
            "attempts": F.count(F.lit(1)),
            "settled_attempts": F.count_if(F.col("status") == SETTLED_PAYMENT_STATUS),
            "first_at": F.min("updated_at"),
            "last_at": F.max("updated_at"),
        },
        order=latest_order("updated_at", "id", null_wins=True),
        carry={"last_status": "status"})
    return out


def consultation_payment_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_consultation_payment_attempts(read_tables(spark, source_dir, ["transactions"]))


CONSULTATION_PAYMENT_ATTEMPTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY consultation_id
                               ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
  FROM transactions WHERE consultation_id IS NOT NULL
)
SELECT consultation_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'settlement') AS settled_attempts,
       min(updated_at) AS first_at, max(updated_at) AS last_at,
       max(status) FILTER (WHERE rn = 1) AS last_status
FROM ranked GROUP BY consultation_id
"""


def build_latest_transaction_per_consultation(t: Tables) -> DataFrame:
    """Each consultation's most recent payment attempt, as a whole row."""
    tr = t["transactions"].where(F.col("consultation_id").isNotNull())
    return latest_row(tr, ["consultation_id"], latest_order("updated_at", "id", null_wins=True))


def latest_transaction_per_consultation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_latest_transaction_per_consultation(
        read_tables(spark, source_dir, ["transactions"]))


LATEST_TRANSACTION_PER_CONSULTATION_SQL = """
SELECT id, consultation_id, price, payment_type, bank, payment_link, status, created_at,
       updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY consultation_id
                                   ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
      FROM transactions WHERE consultation_id IS NOT NULL)
WHERE rn = 1
"""


def build_user_lifetime_value(t: Tables) -> DataFrame:
    """Per user: consultations booked, valid ones, settled spend and ratings given."""
    c = t["consultations"].where(F.col("user_id").isNotNull())
    booked = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("consultations"),
        F.count_if(F.col("status").isin("done", "active", "incoming")).alias("valid_consultations"))
    spend = (settled_pairs(t["transactions"], t["consultations"])
             .where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(_money_sum("price").alias("settled_spend")))
    r = t["ratings"].where(F.col("user_id").isNotNull())
    rated = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_given"),
                                     F.avg("rate").cast("double").alias("avg_rate_given"))
    users = booked.select("user_id").unionByName(rated.select("user_id")).distinct()
    out = (users.join(booked, "user_id", "left").join(spend, "user_id", "left")
           .join(rated, "user_id", "left"))
    return out.select(
        "user_id",
        F.coalesce("consultations", F.lit(0)).cast("bigint").alias("consultations"),
        F.coalesce("valid_consultations", F.lit(0)).cast("bigint").alias("valid_consultations"),
        F.coalesce("settled_spend", F.lit(0)).cast(MONEY).alias("settled_spend"),
        F.coalesce("ratings_given", F.lit(0)).cast("bigint").alias("ratings_given"),
        "avg_rate_given")


def user_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_user_lifetime_value(
        read_tables(spark, source_dir, ["consultations", "transactions", "ratings"]))


USER_LIFETIME_VALUE_SQL = f"""
WITH u AS (SELECT user_id FROM consultations WHERE user_id IS NOT NULL
           UNION SELECT user_id FROM ratings WHERE user_id IS NOT NULL),
b AS (SELECT user_id, count(*) AS n,
             count(*) FILTER (WHERE status IN ('done', 'active', 'incoming')) AS v
      FROM consultations GROUP BY user_id),
s AS (SELECT user_id, sum(price) AS spend FROM ({SETTLED_PAIRS_SQL}) GROUP BY user_id),
r AS (SELECT user_id, count(*) AS n, avg(rate) AS a FROM ratings GROUP BY user_id)
SELECT u.user_id, COALESCE(b.n, 0) AS consultations, COALESCE(b.v, 0) AS valid_consultations,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(38,2)) AS settled_spend,
       COALESCE(r.n, 0) AS ratings_given, CAST(r.a AS DOUBLE) AS avg_rate_given
FROM u LEFT JOIN b USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id)
"""


def build_doctor_scorecard(t: Tables) -> DataFrame:
    """One row per doctor: bookings, patients, revenue, mean rating and published content."""
    doctors = t["doctors"].select(F.col("id").alias("doctor_id")).distinct()
    v = valid_consultations(t["consultations"]).where(F.col("doctor_id").isNotNull())
    bookings = v.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("valid_consultations"),
                                          F.count_distinct("user_id").alias("patients"))
    revenue = build_doctor_settled_revenue(t).select("doctor_id", "revenue")
    rates = (t["ratings"].where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
             .agg(F.avg("rate").cast("double").alias("avg_rating"),
                  F.count(F.lit(1)).alias("ratings")))
    content = []
    for name in ("articles", "stories", "musics"):
        content.append(t[name].where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
                       .agg(F.count(F.lit(1)).alias(name)))
    out = doctors
    for part in [bookings, revenue, rates, *content]:
        out = out.join(part, "doctor_id", "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint")
            for c in ("valid_consultations", "patients", "ratings", "articles", "stories", "musics")}
    out = out.withColumns(zero).withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    return out.select("doctor_id", "valid_consultations", "patients", "revenue", "avg_rating",
                      "ratings", "articles", "stories", "musics")


def doctor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_scorecard(read_tables(
        spark, source_dir,
        ["doctors", "consultations", "transactions", "ratings", "articles", "stories", "musics"]))


DOCTOR_SCORECARD_SQL = f"""
WITH d AS (SELECT DISTINCT id AS doctor_id FROM doctors),
b AS (SELECT doctor_id, count(*) AS v, count(DISTINCT user_id) AS p FROM consultations
      WHERE status IN ('done', 'active', 'incoming') GROUP BY doctor_id),
s AS (SELECT doctor_id, sum(price) AS rev FROM ({SETTLED_PAIRS_SQL}) GROUP BY doctor_id),
r AS (SELECT doctor_id, avg(rate) AS a, count(*) AS n FROM ratings GROUP BY doctor_id),
a AS (SELECT doctor_id, count(*) AS n FROM articles GROUP BY doctor_id),
st AS (SELECT doctor_id, count(*) AS n FROM stories GROUP BY doctor_id),
m AS (SELECT doctor_id, count(*) AS n FROM musics GROUP BY doctor_id)
SELECT d.doctor_id, COALESCE(b.v, 0) AS valid_consultations, COALESCE(b.p, 0) AS patients,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(38,2)) AS revenue, CAST(r.a AS DOUBLE) AS avg_rating,
       COALESCE(r.n, 0) AS ratings, COALESCE(a.n, 0) AS articles, COALESCE(st.n, 0) AS stories,
       COALESCE(m.n, 0) AS musics
FROM d LEFT JOIN b USING (doctor_id) LEFT JOIN s USING (doctor_id) LEFT JOIN r USING (doctor_id)
       LEFT JOIN a USING (doctor_id) LEFT JOIN st USING (doctor_id) LEFT JOIN m USING (doctor_id)
"""


def build_repeat_booking_by_doctor(t: Tables) -> DataFrame:
    """Per doctor: patients, patients with two or more valid consultations, their share."""
    v = valid_consultations(t["consultations"]).where(
        F.col("doctor_id").isNotNull() & F.col("user_id").isNotNull())
    per_pair = v.groupBy("doctor_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("n") >= 2).alias("repeat_patients"))
    return out.withColumn("repeat_share", safe_ratio("repeat_patients", "patients"))


def repeat_booking_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_repeat_booking_by_doctor(read_tables(spark, source_dir, ["consultations"]))


REPEAT_BOOKING_BY_DOCTOR_SQL = """
WITH p AS (SELECT doctor_id, user_id, count(*) AS n FROM consultations
           WHERE status IN ('done', 'active', 'incoming') AND doctor_id IS NOT NULL
             AND user_id IS NOT NULL GROUP BY ALL)
SELECT doctor_id, count(*) AS patients, count(*) FILTER (WHERE n >= 2) AS repeat_patients,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM p GROUP BY doctor_id
"""


def build_consultation_duration_by_doctor(t: Tables) -> DataFrame:
    """Per doctor: count, mean and exact median minutes of finished consultations.

    The median is computed by rank over one-minute buckets
    (:func:`starmart.operators.aggregates.exact_median`), so a busy doctor's
    durations are never gathered in one task.
    """
    c = t["consultations"].where(
        (F.col("status") == "done") & F.col("doctor_id").isNotNull()
        & F.col("created_at").isNotNull() & F.col("updated_at").isNotNull()
        & (F.col("updated_at") >= F.col("created_at")))
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at"))
    c = c.withColumn("minutes", micros.cast("double") / F.lit(60_000_000.0))
    stats = c.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("finished"),
                                       F.avg("minutes").alias("mean_minutes"))
    median = exact_median(c, ["doctor_id"], "minutes", out="median_minutes")
    return stats.join(median, "doctor_id", "left").select(
        "doctor_id", "finished", "mean_minutes", "median_minutes")


def consultation_duration_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_consultation_duration_by_doctor(read_tables(spark, source_dir, ["consultations"]))


CONSULTATION_DURATION_BY_DOCTOR_SQL = """
WITH c AS (SELECT doctor_id,
                  (epoch_us(updated_at) - epoch_us(created_at)) / 60000000.0 AS minutes
           FROM consultations
           WHERE status = 'done' AND doctor_id IS NOT NULL AND created_at IS NOT NULL
             AND updated_at IS NOT NULL AND updated_at >= created_at)
SELECT doctor_id, count(*) AS finished, avg(minutes) AS mean_minutes,
       CAST(quantile_cont(minutes, 0.5) AS DOUBLE) AS median_minutes
FROM c GROUP BY doctor_id
"""


def build_monthly_settled_revenue_by_bank(t: Tables) -> DataFrame:
    """Monthly settled revenue by normalised bank and payment type."""
    pairs = settled_pairs(t["transactions"], t["consultations"]).where(
        F.col("t_updated_at").isNotNull())
    return (pairs.groupBy(month_start("t_updated_at").alias("month"),
                          F.lower(F.trim("bank")).alias("bank"), "payment_type")
            .agg(_money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("transactions")))


def monthly_settled_revenue_by_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_monthly_settled_revenue_by_bank(
        read_tables(spark, source_dir, ["transactions", "consultations"]))


MONTHLY_SETTLED_REVENUE_BY_BANK_SQL = f"""
WITH p AS ({SETTLED_PAIRS_SQL})
SELECT CAST(date_trunc('month', t_updated_at) AS DATE) AS month, lower(trim(bank)) AS bank,
       payment_type, CAST(COALESCE(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) AS transactions
FROM p WHERE t_updated_at IS NOT NULL GROUP BY ALL
"""
