"""Ratings, moods, users and publication analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, to_day
from starmart.functions.text import normalise_email
from starmart.operators.aggregates import latest_row
from starmart.operators.asof import asof_latest
from starmart.operators.joins import join_lookup
from starmart.plans.common import Tables, read_tables

# ---------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------


def build_rating_distribution_by_doctor(t: Tables) -> DataFrame:
    """Per doctor, the number of ratings with each score; a null score is its own group."""
    r = t["ratings"].where(F.col("doctor_id").isNotNull())
    return r.groupBy("doctor_id", "rate").agg(F.count(F.lit(1)).alias("ratings"))


def rating_distribution_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rating_distribution_by_doctor(read_tables(spark, source_dir, ["ratings"]))


RATING_DISTRIBUTION_BY_DOCTOR_SQL = """
SELECT doctor_id, rate, count(*) AS ratings FROM ratings
WHERE doctor_id IS NOT NULL GROUP BY ALL
"""


def build_doctor_rating_running_average(t: Tables) -> DataFrame:
    """Per doctor and rating day, the mean of all ratings up to and including that day.

    Ratings are first reduced to one row per doctor and day; the running sums
    then run over those day rows, so a busy doctor's window holds at most one
    row per calendar day.
    """
    r = t["ratings"].where(F.col("doctor_id").isNotNull() & F.col("rate").isNotNull()
                           & F.col("updated_at").isNotNull())
    days = r.groupBy("doctor_id", to_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("day_ratings"), F.sum("rate").alias("day_sum"))
    w = (Window.partitionBy("doctor_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = days.withColumns({
        "cumulative_ratings": F.sum("day_ratings").over(w),
        "__cum_sum": F.sum("day_sum").over(w),
    })
    return out.select("doctor_id", "day", "day_ratings",
                      F.col("cumulative_ratings").cast("bigint").alias("cumulative_ratings"),
                      (F.col("__cum_sum").cast("double") / F.col("cumulative_ratings"))
                      .alias("running_avg"))


def doctor_rating_running_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_rating_running_average(read_tables(spark, source_dir, ["ratings"]))


DOCTOR_RATING_RUNNING_AVERAGE_SQL = """
WITH d AS (SELECT doctor_id, CAST(updated_at AS DATE) AS day, count(*) AS day_ratings,
                  sum(rate) AS day_sum
           FROM ratings WHERE doctor_id IS NOT NULL AND rate IS NOT NULL
             AND updated_at IS NOT NULL GROUP BY ALL)
SELECT doctor_id, day, day_ratings,
       CAST(sum(day_ratings) OVER w AS BIGINT) AS cumulative_ratings,
       CAST(sum(day_sum) OVER w AS DOUBLE) / sum(day_ratings) OVER w AS running_avg
FROM d WINDOW w AS (PARTITION BY doctor_id ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def build_rating_after_consultation(t: Tables) -> DataFrame:
    """Each rating with the latest finished consultation of the same pair before it.

    An as-of join on (user, doctor): the candidate is the 'done' consultation
    with the greatest ``updated_at`` (ties: greatest id) at or before the
    rating's time. See :func:`starmart.operators.asof.asof_latest` for how a
    busy pair is kept from landing in one task.
    """
    keys = ["user_id", "doctor_id"]
    ratings = t["ratings"].where(F.col("user_id").isNotNull() & F.col("doctor_id").isNotNull()
                                 & F.col("updated_at").isNotNull())
    cons = t["consultations"].where(F.col("status") == "done").select(
        *keys, F.col("id").alias("c_id"), F.col("updated_at").alias("c_ts"))
    left = ratings.select(F.col("id").alias("rating_id"), *keys, "rate",
                          F.col("updated_at").alias("r_ts"))
    matched = asof_latest(left, cons, keys, "r_ts", "c_ts", "c_id", ["c_id", "c_ts"])
    gap = F.timestamp_diff("MICROSECOND", F.col("match.c_ts"), F.col("r_ts")).cast("double")
    return matched.select("rating_id", "user_id", "doctor_id", "rate",
                          F.col("match.c_id").alias("consultation_id"),
                          (gap / 3.6e9).alias("gap_hours"))


def rating_after_consultation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rating_after_consultation(
        read_tables(spark, source_dir, ["ratings", "consultations"]))


RATING_AFTER_CONSULTATION_SQL = """
WITH r AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND doctor_id IS NOT NULL
           AND updated_at IS NOT NULL),
c AS (SELECT * FROM consultations WHERE status = 'done' AND user_id IS NOT NULL
      AND doctor_id IS NOT NULL AND updated_at IS NOT NULL),
m AS (
  SELECT r.id AS rating_id, r.user_id, r.doctor_id, r.rate, r.updated_at AS r_ts,
         arg_max(c.id, (c.updated_at, c.id)) AS consultation_id,
         max(c.updated_at) AS c_ts
  FROM r LEFT JOIN c ON c.user_id = r.user_id AND c.doctor_id = r.doctor_id
                    AND c.updated_at <= r.updated_at
  GROUP BY ALL
)
SELECT rating_id, user_id, doctor_id, rate, consultation_id,
       (epoch_us(r_ts) - epoch_us(c_ts)) / 3600000000.0 AS gap_hours
FROM m
"""

# ---------------------------------------------------------------------------
# Moods
# ---------------------------------------------------------------------------


def _named_moods(t: Tables) -> DataFrame:
    return join_lookup(t["moods"], t["mood_types"], "mood_type_id", "id", ["name"],
                       prefix="type_").withColumnRenamed("type_name", "moods_name")


def build_mood_daily_distribution(t: Tables) -> DataFrame:
    """Per day and mood name, entries and distinct users; unmatched names are null."""
    m = _named_moods(t).where(F.col("date").isNotNull())
    return m.groupBy("date", "moods_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("user_id").alias("users"))


def mood_daily_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_mood_daily_distribution(read_tables(spark, source_dir, ["moods", "mood_types"]))


MOOD_DAILY_DISTRIBUTION_SQL = """
SELECT m.date, t.name AS moods_name, count(*) AS entries, count(DISTINCT m.user_id) AS users
FROM moods m LEFT JOIN mood_types t ON m.mood_type_id = t.id
WHERE m.date IS NOT NULL GROUP BY ALL
"""


def build_user_mood_streaks(t: Tables) -> DataFrame:
    """Per user, days logged and the longest run of consecutive logged days (earliest on ties).

    Gaps and islands: over a user's distinct dates, ``date - row_number``
    is constant within a run of consecutive days. The window holds one row
    per distinct calendar day of a user, so its size is bounded by the
    calendar, not by how many entries a user logs.
    """
    days = (t["moods"].where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
            .select("user_id", "date").distinct())
    w = Window.partitionBy("user_id").orderBy("date")
    islands = days.withColumn("__grp", F.date_sub("date", F.row_number().over(w)))
    runs = islands.groupBy("user_id", "__grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = F.max_by(F.struct("start", "end", "len"),
                    F.struct(F.col("len"), F.negative(F.datediff("start", F.lit("1970-01-01")))))
    out = runs.groupBy("user_id").agg(F.sum("len").cast("bigint").alias("days_logged"),
                                      best.alias("__b"))
    return out.select("user_id", "days_logged",
                      F.col("__b.len").cast("bigint").alias("longest_streak"),
                      F.col("__b.start").alias("streak_start"),
                      F.col("__b.end").alias("streak_end"))


def user_mood_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_user_mood_streaks(read_tables(spark, source_dir, ["moods"]))


USER_MOOD_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, date FROM moods
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
g AS (SELECT user_id, date,
             date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS grp
      FROM d),
runs AS (SELECT user_id, grp, count(*) AS len, min(date) AS s, max(date) AS e
         FROM g GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s ASC) AS rn,
                  sum(len) OVER (PARTITION BY user_id) AS days_logged FROM runs)
SELECT user_id, CAST(days_logged AS BIGINT) AS days_logged, len AS longest_streak,
       s AS streak_start, e AS streak_end
FROM ranked WHERE rn = 1
"""


def build_user_latest_mood(t: Tables) -> DataFrame:
    """Each user's most recent mood (greatest date, then created_at, then id) with its name."""
    moods = t["moods"].where(F.col("user_id").isNotNull())
    order = F.struct(F.col("date").isNotNull(), F.col("date"),
                     F.col("created_at").isNotNull(), F.col("created_at"), F.col("id"))
    latest = latest_row(moods.select("id", "user_id", "mood_type_id", "date", "created_at"),
                        ["user_id"], order)
    named = join_lookup(latest, t["mood_types"], "mood_type_id", "id", ["name"], prefix="type_")
    return named.select("user_id", F.col("id").alias("user_mood_id"), "date",
                        F.col("type_name").alias("moods_name"))


def user_latest_mood(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_user_latest_mood(read_tables(spark, source_dir, ["moods", "mood_types"]))


USER_LATEST_MOOD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY date DESC NULLS LAST, created_at DESC NULLS LAST,
                                        id DESC) AS rn
  FROM moods WHERE user_id IS NOT NULL
)
SELECT r.user_id, r.id AS user_mood_id, r.date, t.name AS moods_name
FROM ranked r LEFT JOIN mood_types t ON r.mood_type_id = t.id WHERE rn = 1
"""

def build_mood_before_consultation(t: Tables) -> DataFrame:
    """Each consultation with the mood its user last logged at or before booking.

    An as-of join on the user: the candidate is the mood with the greatest
    ``created_at`` (ties: greatest id) not after the consultation's
    ``created_at``. Every consultation is kept; one whose user logged no mood
    before it (or that has no user or booking time) has null mood columns.
    The mood's name is looked up after the match, and ``hours_before`` is the
    time from logging the mood to booking. See
    :func:`starmart.operators.asof.asof_latest` for how a user who logs a
    large share of all moods is kept from landing in one task.
    """
    cons = t["consultations"].select(F.col("id").alias("consultation_id"), "user_id",
                                     "doctor_id", F.col("created_at").alias("booked_at"))
    moods = t["moods"].select("user_id", F.col("id").alias("mood_id"), "mood_type_id",
                              F.col("created_at").alias("logged_at"))
    matched = asof_latest(cons, moods, ["user_id"], "booked_at", "logged_at", "mood_id",
                          ["mood_id", "mood_type_id", "logged_at"])
    flat = matched.select("consultation_id", "user_id", "doctor_id", "booked_at",
                          F.col("match.mood_id").alias("mood_id"),
                          F.col("match.mood_type_id").alias("mood_type_id"),
                          F.col("match.logged_at").alias("mood_logged_at"))
    named = join_lookup(flat, t["mood_types"], "mood_type_id", "id", ["name"], prefix="type_")
    gap = F.timestamp_diff("MICROSECOND", F.col("mood_logged_at"), F.col("booked_at"))
    return named.select("consultation_id", "user_id", "doctor_id", "booked_at", "mood_id",
                        F.col("type_name").alias("moods_name"), "mood_logged_at",
                        (gap.cast("double") / 3.6e9).alias("hours_before"))


def mood_before_consultation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_mood_before_consultation(
        read_tables(spark, source_dir, ["consultations", "moods", "mood_types"]))


MOOD_BEFORE_CONSULTATION_SQL = """
WITH m AS (
  SELECT c.id AS consultation_id,
         arg_max(mo.id, (mo.created_at, mo.id)) AS mood_id,
         max(mo.created_at) AS mood_logged_at
  FROM consultations c JOIN moods mo
    ON mo.user_id = c.user_id AND mo.created_at <= c.created_at
  GROUP BY c.id
)
SELECT c.id AS consultation_id, c.user_id, c.doctor_id, c.created_at AS booked_at,
       m.mood_id, t.name AS moods_name, m.mood_logged_at,
       (epoch_us(c.created_at) - epoch_us(m.mood_logged_at)) / 3600000000.0 AS hours_before
FROM consultations c
LEFT JOIN m ON m.consultation_id = c.id
LEFT JOIN moods mo ON mo.id = m.mood_id
LEFT JOIN mood_types t ON t.id = mo.mood_type_id
"""


# ---------------------------------------------------------------------------
# Users and publications
# ---------------------------------------------------------------------------


def build_duplicate_user_emails(t: Tables) -> DataFrame:
    """Normalised e-mail addresses held by two or more user accounts."""
    u = t["users"].where(F.col("email").isNotNull())
    out = u.groupBy(normalise_email("email").alias("email")).agg(
        F.count(F.lit(1)).alias("accounts"), F.min("id").alias("first_user_id"),
        F.max("id").alias("last_user_id"))
    return out.where(F.col("accounts") >= 2)


def duplicate_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_duplicate_user_emails(read_tables(spark, source_dir, ["users"]))


DUPLICATE_USER_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, count(*) AS accounts, min(id) AS first_user_id,
       max(id) AS last_user_id
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def build_doctor_publication_monthly(t: Tables) -> DataFrame:
    """Per doctor and month, articles, stories and music items published."""
    parts = []
    for name, ts in (("articles", "date"), ("stories", "date"), ("musics", "created_at")):
        parts.append(t[name].select("doctor_id", month_start(ts).alias("month"),
                                    F.lit(name).alias("kind")))
    items = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(
        F.col("doctor_id").isNotNull() & F.col("month").isNotNull())
    return items.groupBy("doctor_id", "month").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("articles", "stories", "musics")])


def doctor_publication_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_publication_monthly(
        read_tables(spark, source_dir, ["articles", "stories", "musics"]))


DOCTOR_PUBLICATION_MONTHLY_SQL = """
WITH i AS (
  SELECT doctor_id, CAST(date_trunc('month', date) AS DATE) AS month, 'a' AS k FROM articles
  UNION ALL SELECT doctor_id, CAST(date_trunc('month', date) AS DATE), 's' FROM stories
  UNION ALL SELECT doctor_id, CAST(date_trunc('month', created_at) AS DATE), 'm' FROM musics
)
SELECT doctor_id, month, count(*) FILTER (WHERE k = 'a') AS articles,
       count(*) FILTER (WHERE k = 's') AS stories, count(*) FILTER (WHERE k = 'm') AS musics
FROM i WHERE doctor_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""
