"""Jobs for people's privacy: an extract without identities, and erasure on request."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import join_lookup
from starmart.plans.common import Tables

# ---------------------------------------------------------------------------
# Consultations for research
# ---------------------------------------------------------------------------

# Patients who must share a combination of traits before it is given out.
MIN_PATIENTS = 5
TRAITS = ["age_band", "gender", "specialist"]


def keyed_hash(secret: bytes):
    """A column function from an id to its HMAC-SHA256 under ``secret``, in hex.

    The secret travels inside the function, so unlike a literal it never shows
    in query plans or event logs.
    """
    @F.pandas_udf("string")
    def key(ids: pd.Series) -> pd.Series:
        return pd.Series([hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in ids],
                         dtype="object")

    return key


def _hide_rare_traits(rows: DataFrame, patients: DataFrame, hidden: list[str]) -> DataFrame:
    """Null the ``hidden`` traits of rows whose combination too few patients share.

    With nothing to hide, those rows are left out. ``patients`` has one row per
    patient and combination.
    """
    rare = (patients.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("__patients"))
            .where(F.col("__patients") < MIN_PATIENTS).drop("__patients").alias("rare"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"rare.{c}")) for c in TRAITS]
    if not hidden:
        return rows.alias("r").join(rare, same, "left_anti")
    flagged = rows.alias("r").join(rare.withColumn("__rare", F.lit(True)).alias("rare"), same, "left")
    return flagged.select(*[
        F.when(F.col("__rare").isNull(), F.col(f"r.{c}")).alias(c) if c in hidden else F.col(f"r.{c}")
        for c in rows.columns])


def deidentify_consultations(t: Tables, secret: bytes) -> DataFrame:
    """Consultations of known users for researchers, without identities or rare traits.

    A patient appears under a key that is the same in all their rows and cannot
    be worked out without ``secret``; keep the secret to extend an extract later
    and destroy it to make the keys final. Of the times only the month is given
    and of the age only the decade. Where fewer than ``MIN_PATIENTS`` patients
    share a combination of age band, gender and specialist, age band and gender
    are hidden; rows whose combination is still as rare are left out.

    If a user or doctor id occurs repeatedly, one of its rows counts.
    """
    if not secret:
        raise ValueError("the patient keys need a secret")
    users = t["users"].where("id is not null").groupBy("id").agg(
        F.min(F.struct("age", "gender")).alias("u")).select(
        F.col("id").alias("user_id"), (F.floor(F.col("u.age") / 10) * 10).cast("bigint").alias("age_band"),
        F.col("u.gender").alias("gender"))
    doctors = t["doctors"].where("id is not null").groupBy("id").agg(F.min("specialist").alias("specialist"))
    rows = join_lookup(t["consultations"].join(users, "user_id"), doctors, "doctor_id", "id", ["specialist"])
    rows = rows.select("user_id", F.trunc("created_at", "month").alias("month"), *TRAITS, "status")
    patients = rows.select("user_id", *TRAITS).distinct()
    for hidden in (["age_band", "gender"], []):
        rows, patients = (_hide_rare_traits(rows, patients, hidden),
                          _hide_rare_traits(patients, patients, hidden).distinct())
    return rows.select(keyed_hash(secret)("user_id").alias("patient_key"), "month", "specialist",
                       "age_band", "gender", "status")


# ---------------------------------------------------------------------------
# Erasing users
# ---------------------------------------------------------------------------

ERASURE_TABLES = ["users", "posts", "moods", "consultations", "ratings", "reactions", "transactions",
                  "complaints"]


def _is_in(ids: DataFrame, column: str, flag: str):
    """A step that flags the rows whose ``column`` is among ``ids``; null is among none.

    Most rows may have a null there. The second key spreads them by their own id, where
    they would otherwise all meet in one task.
    """
    known = ids.select(F.col(ids.columns[0]).alias("__id")).where("__id is not null").distinct()
    known = known.withColumn("__spread", F.xxhash64(F.col("__id").cast("bigint"))).withColumn(flag, F.lit(True))

    def step(rows: DataFrame) -> DataFrame:
        spread = F.xxhash64(F.coalesce(F.col(column), F.col("id")).cast("bigint"))
        same = (F.col(column) == F.col("__id")) & (spread == F.col("__spread"))
        return rows.join(known, same, "left").drop("__id", "__spread")

    return step


def rows_to_erase(t: Tables, user_ids: DataFrame) -> dict[str, DataFrame]:
    """Every table that holds data of users, with a flag ``erased`` on the rows about ``user_ids``.

    Those are the users; their posts, moods, consultations, ratings and
    reactions; anyone's reactions to an erased post; the payments of an erased
    consultation; and the complaints it names.
    """
    out = {}
    for name in ERASURE_TABLES[:6]:
        key = "id" if name == "users" else "user_id"
        out[name] = t[name].transform(_is_in(user_ids, key, "erased"))
    posts, consultations = out["posts"].where("erased"), out["consultations"].where("erased")
    on_post = F.when(F.col("content_type") == "post", F.col("content_id"))
    out["reactions"] = (out["reactions"].withColumn("__post", on_post)
                        .transform(_is_in(posts.select("id"), "__post", "__on_erased"))
                        .withColumn("erased", F.coalesce("erased", "__on_erased"))
                        .drop("__post", "__on_erased"))
    out["transactions"] = t["transactions"].transform(
        _is_in(consultations.select("id"), "consultation_id", "erased"))
    out["complaints"] = t["complaints"].transform(
        _is_in(consultations.select("complaint_id"), "id", "erased"))
    return {name: df.withColumn("erased", F.coalesce("erased", F.lit(False))) for name, df in out.items()}


def erase_users(spark: SparkSession, t: Tables, user_ids: DataFrame, folder: str) -> DataFrame:
    """Write each table to ``folder/<table>`` without its rows about ``user_ids``; report what went.

    ``user_ids`` has one column of ids, and ids without a user are fine: rows
    that still name them go too. All other rows are written unchanged. The
    tables given are left as they are, so the caller swaps them for the new ones
    once all are written. The report has ``table_name``, ``rows_erased``,
    ``rows_left`` and ``id_sum_left``, the sum of the ids left.
    """
    parts = []
    for name, flagged in rows_to_erase(t, user_ids).items():
        flagged.where("not erased").drop("erased").write.mode("errorifexists").parquet(f"{folder}/{name}")
        left = spark.read.schema(t[name].schema).parquet(f"{folder}/{name}")
        both = (t[name].select("id", F.lit(False).alias("left"))
                .unionByName(left.select("id", F.lit(True).alias("left"))))
        id_sum = F.sum(F.when(F.col("left"), F.col("id")).cast("decimal(38,0)"))
        parts.append(both.agg(
            F.lit(name).alias("table_name"),
            (F.count_if(~F.col("left")) - F.count_if("left")).alias("rows_erased"),
            F.count_if("left").alias("rows_left"),
            F.coalesce(id_sum, F.lit(0)).cast("decimal(38,0)").alias("id_sum_left")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------

# The extract with the user's id in place of the patient key.
DEIDENTIFIED_CONSULTATIONS_SQL = f"""
WITH c AS (
  SELECT c.user_id, CAST(date_trunc('month', c.created_at) AS DATE) AS month, d.specialist,
         CAST(floor(u.age / 10.0) * 10 AS BIGINT) AS age_band, u.gender, c.status
  FROM consultations c
  JOIN (SELECT DISTINCT id, age, gender FROM users) u ON u.id = c.user_id
  LEFT JOIN (SELECT DISTINCT id, specialist FROM doctors) d ON d.id = c.doctor_id),
shared AS (SELECT age_band, gender, specialist, count(DISTINCT user_id) AS n FROM c GROUP BY ALL),
hidden AS (
  SELECT c.user_id, c.month, c.specialist, CASE WHEN n >= {MIN_PATIENTS} THEN c.age_band END AS age_band,
         CASE WHEN n >= {MIN_PATIENTS} THEN c.gender END AS gender, c.status
  FROM c JOIN shared s ON c.age_band IS NOT DISTINCT FROM s.age_band
    AND c.gender IS NOT DISTINCT FROM s.gender AND c.specialist IS NOT DISTINCT FROM s.specialist),
again AS (SELECT age_band, gender, specialist, count(DISTINCT user_id) AS n FROM hidden GROUP BY ALL)
SELECT h.* FROM hidden h JOIN again s ON h.age_band IS NOT DISTINCT FROM s.age_band
  AND h.gender IS NOT DISTINCT FROM s.gender AND h.specialist IS NOT DISTINCT FROM s.specialist
WHERE n >= {MIN_PATIENTS}
"""


def erase_users_sql(condition: str) -> str:
    """The report on erasing the users whose id, called ``u``, meets ``condition``."""
    def of(column: str) -> str:
        return f"coalesce((SELECT {condition} FROM (SELECT {column} AS u)), false)"

    erased = {n: of("id" if n == "users" else "user_id") for n in ERASURE_TABLES[:6]}
    erased["reactions"] += (" OR coalesce(content_type = 'post' AND content_id IN (SELECT id FROM posts "
                            f"WHERE id IS NOT NULL AND {erased['posts']}), false)")
    for name, column, named in (("transactions", "consultation_id", "id"), ("complaints", "id", "complaint_id")):
        erased[name] = (f"coalesce({column} IN (SELECT {named} FROM consultations WHERE {named} IS NOT NULL "
                        f"AND {erased['consultations']}), false)")
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) FILTER (WHERE gone) AS rows_erased, "
        f"count(*) FILTER (WHERE NOT gone) AS rows_left, CAST(coalesce(sum(CAST(id AS HUGEINT)) "
        f"FILTER (WHERE NOT gone), 0) AS DECIMAL(38,0)) AS id_sum_left FROM (SELECT id, {e} AS gone FROM {n})"
        for n, e in erased.items())
