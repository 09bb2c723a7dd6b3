"""Management reports: revenue with every subtotal, and how busy doctors are at their peak."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.filters import valid_consultations
from starmart.plans.common import Tables, read_tables
from starmart.plans.dimensions import DIM_DOCTORS_SQL, build_dim_doctors
from starmart.plans.facts import settled_pairs

TRAITS = ["month", "specialist", "practice_city", "payment_type"]


def build_settled_revenue_cube(t: Tables) -> DataFrame:
    """Settled revenue, payments and patients for every selection of month, specialty, city and payment type.

    ``level`` names the selected traits; the others are null. Payments are first
    summed per patient, so a patient counts once in each subtotal without any task
    gathering all of its patients.
    """
    pairs = settled_pairs(t["transactions"], t["consultations"]).where("t_updated_at is not null")
    sums = pairs.groupBy("doctor_id", month_start("t_updated_at").alias("month"), "payment_type", "user_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    doctors = build_dim_doctors(t).select("doctor_id", "specialist", "practice_city")
    levels = [level for size in range(len(TRAITS) + 1) for level in combinations(TRAITS, size)]
    columns = [*TRAITS, "user_id"]
    patients = sums.join(doctors, "doctor_id", "left").groupingSets(
        [[F.col(c) for c in (*level, "user_id")] for level in levels], *columns).agg(
        F.grouping_id(*columns).alias("left_out"), F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))
    bit = {c: 1 << (len(columns) - 1 - k) for k, c in enumerate(columns)}
    level = F.concat_ws(",", *(F.when(F.col("left_out").bitwiseAND(bit[c]) == 0, c) for c in TRAITS))
    return patients.groupBy(level.alias("level"), *TRAITS).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.sum("transactions").alias("transactions"), F.count("user_id").alias("patients"))


def settled_revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_settled_revenue_cube(read_tables(spark, source_dir, ["transactions", "consultations", "doctors"]))


def build_doctor_peak_load(consultations: DataFrame) -> DataFrame:
    """Per doctor and day, the most consultations open at once, since when, and the hours with any open.

    A consultation is open from ``created_at`` to before ``updated_at``. Openings and
    closings are summed per moment and per day, and each day starts with what the
    days before left open, so no task handles more than one doctor's day at a time.
    """
    rows = valid_consultations(consultations).where("doctor_id is not null and updated_at > created_at")
    steps = rows.select("doctor_id", F.explode(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("updated_at").alias("at"), F.lit(-1).alias("step")))).alias("e")).select("doctor_id", "e.*")
    steps = steps.groupBy("doctor_id", F.to_date("at").alias("day"), "at").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("doctor_id").orderBy("day")
    days = steps.groupBy("doctor_id", "day").agg(F.sum("step").alias("step")).select(
        "doctor_id", "day", F.sum("step").over(by_day).alias("left_open"), "step", F.lead("day").over(by_day).alias("next_day"))
    # Days without any opening or closing on which the number stays as it is.
    still = days.where("left_open > 0 and datediff(next_day, day) > 1").select(
        "doctor_id", F.explode(F.expr("sequence(day + 1, next_day - 1)")).alias("day"), "left_open")
    midnight = F.col("day").cast("timestamp_ntz")
    starts = days.select("doctor_id", "day", midnight.alias("at"), (F.col("left_open") - F.col("step")).alias("step")).unionByName(
        still.select("doctor_id", "day", midnight.alias("at"), F.col("left_open").alias("step")))
    steps = steps.unionByName(starts).groupBy("doctor_id", "day", "at").agg(F.sum("step").alias("step"))
    in_day = Window.partitionBy("doctor_id", "day").orderBy("at")
    spans = steps.select("doctor_id", "day", "at", F.sum("step").over(in_day).alias("open"), F.coalesce(
        F.lead("at").over(in_day), F.date_add("day", 1).cast("timestamp_ntz")).alias("until"))
    busy = F.when(F.col("open") > 0, F.timestamp_diff("MICROSECOND", "at", "until")).otherwise(0)
    return spans.groupBy("doctor_id", "day").agg(
        F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"),
        (F.sum(busy) / 3.6e9).alias("busy_hours")).where("peak > 0")


def doctor_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_doctor_peak_load(read_tables(spark, source_dir, ["consultations"])["consultations"])


SETTLED_REVENUE_CUBE_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', t.updated_at) AS DATE) AS month, d.specialist, d.practice_city, t.payment_type,
         t.price, c.user_id
  FROM transactions t JOIN consultations c ON t.consultation_id = c.id
  LEFT JOIN ({DIM_DOCTORS_SQL}) d ON d.doctor_id = c.doctor_id
  WHERE c.status IN ('done', 'active', 'incoming') AND c.payment_status = 'settlement' AND t.updated_at IS NOT NULL)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(specialist) = 0 THEN 'specialist' END,
         CASE WHEN GROUPING(practice_city) = 0 THEN 'practice_city' END,
         CASE WHEN GROUPING(payment_type) = 0 THEN 'payment_type' END) AS level,
       month, specialist, practice_city, payment_type, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) AS transactions, count(DISTINCT user_id) AS patients
FROM p GROUP BY CUBE (month, specialist, practice_city, payment_type)
"""

DOCTOR_PEAK_LOAD_SQL = """
WITH c AS (SELECT id, doctor_id, created_at AS s, updated_at AS e FROM consultations
           WHERE status IN ('done', 'active', 'incoming') AND doctor_id IS NOT NULL AND updated_at > created_at),
d AS (SELECT id, doctor_id, CAST(unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS DATE) AS day, s, e FROM c),
x AS (SELECT id, doctor_id, day, greatest(s, CAST(day AS TIMESTAMP)) AS s, least(e, CAST(day + 1 AS TIMESTAMP)) AS e
      FROM d WHERE e > CAST(day AS TIMESTAMP)),
n AS (SELECT a.doctor_id, a.day, a.s, count(DISTINCT b.id) AS n FROM x a JOIN x b
      ON a.doctor_id = b.doctor_id AND a.day = b.day AND b.s <= a.s AND b.e > a.s GROUP BY ALL),
peaks AS (SELECT doctor_id, day, n AS peak, s AS peak_at,
                 row_number() OVER (PARTITION BY doctor_id, day ORDER BY n DESC, s) AS k FROM n),
covered AS (SELECT doctor_id, day, s, e, max(e) OVER (PARTITION BY doctor_id, day ORDER BY s, e, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM x),
busy AS (SELECT doctor_id, day, sum(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(until, s))))) / 3.6e9 AS busy_hours
         FROM covered GROUP BY ALL)
SELECT doctor_id, day, peak, peak_at, CAST(busy_hours AS DOUBLE) AS busy_hours FROM peaks JOIN busy USING (doctor_id, day) WHERE k = 1
"""
