"""Forecast of consultation demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_ts, ts_literal
from starmart.plans.common import read_tables

#: Bookings of so many days before the cutoff set a doctor's level; older ones say little.
LEARNING_DAYS = 56
FORECAST_DAYS = 14


def forecast_bookings(consultations: DataFrame, cutoff, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected bookings per doctor and day for the ``days`` days that start at ``cutoff``.

    A doctor's recent mean bookings per day are multiplied by how busy that
    weekday is over all doctors: a single doctor has too few bookings to show a
    weekly pattern. Doctors whose bookings are all older get zero. Bookings at
    or after ``cutoff`` are never read.
    """
    start = parse_ts(cutoff)
    past = consultations.where(F.col("doctor_id").isNotNull()
                               & (F.col("created_at") < ts_literal(start)))
    recent = F.col("created_at") >= ts_literal(start - dt.timedelta(days=LEARNING_DAYS))
    doctors = past.groupBy("doctor_id").agg(F.count_if(recent).alias("bookings"))
    weekdays = {r["weekday"]: (r["bookings"], r["first"]) for r in past.where(recent).groupBy(
        F.weekday("created_at").alias("weekday")).agg(
            F.count(F.lit(1)).alias("bookings"), F.min("created_at").alias("first")).collect()}
    total = sum(n for n, _ in weekdays.values())
    first = min((f for _, f in weekdays.values()), default=start)
    learned = max(1, (start - first).total_seconds() / 86400)

    def rate(day: dt.datetime) -> float:
        share = weekdays.get(day.weekday(), (0, None))[0] / total if total else 0.0
        return 7 * share / learned

    ahead = [start + dt.timedelta(days=i) for i in range(days)]
    rates = F.array(*(F.struct(F.lit(d.date()).alias("day"), F.lit(rate(d)).alias("rate")) for d in ahead))
    return doctors.select("doctor_id", "bookings", F.inline(rates)).select(
        "doctor_id", "day", (F.col("bookings") * F.col("rate")).alias("expected_bookings"))


def consultation_demand_forecast(spark: SparkSession, source_dir: str,
                                 cutoff="2024-03-18 00:00:00") -> DataFrame:
    """Two weeks of expected bookings for the doctors under ``source_dir``."""
    return forecast_bookings(read_tables(spark, source_dir, ["consultations"])["consultations"], cutoff)
