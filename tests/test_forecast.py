"""The demand forecast beats repeating last week and never looks ahead."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from starmart.plans.common import read_tables
from starmart.plans.forecast import forecast_bookings

CUTOFF = dt.datetime(2024, 3, 18)


def test_forecast_beats_last_week(spark, sf001):
    consultations = read_tables(spark, sf001, ["consultations"])["consultations"]
    rows = forecast_bookings(consultations, str(CUTOFF)).collect()
    booked = Counter((r.doctor_id, r.created_at.date()) for r in consultations.collect())
    error = naive = 0.0
    for r in rows:
        ahead = (r.day - CUTOFF.date()).days
        last_week = booked[r.doctor_id, CUTOFF.date() - dt.timedelta(days=7 - ahead % 7)]
        error += (r.expected_bookings - booked[r.doctor_id, r.day]) ** 2
        naive += (last_week - booked[r.doctor_id, r.day]) ** 2
    assert len(rows) == 14 * len({r.doctor_id for r in rows}) and min(r.expected_bookings for r in rows) >= 0
    assert error <= 0.8 * naive
    known = consultations.where(F.col("created_at") < F.lit(str(CUTOFF)).cast("timestamp_ntz"))
    assert sorted(forecast_bookings(known, str(CUTOFF)).collect()) == sorted(rows)
    assert forecast_bookings(known.limit(0), str(CUTOFF)).count() == 0
