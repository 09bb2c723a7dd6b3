"""Hand-derived expectations on small tables with the odd rows the jobs must handle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.fixtures import (
    RUN_TS,
    consultation_tables,
    engagement_tables,
    mood_tables,
    table,
    ts,
)

from starmart.plans import dimensions, facts


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_engagement_boundaries_and_copies(spark):
    t = engagement_tables(spark)
    out = facts.build_fact_article_fix(t, RUN_TS)
    assert out.columns == ["article_id", "total_like", "view_count", "upload_at", "updated_at"]
    assert rows(out, ["article_id", "total_like", "view_count"]) == [
        (1, 2, 1), (2, 0, 2), (3, 0, 0)]
    assert {(r.upload_at, r.updated_at) for r in out.collect()} == {("2024-01-16", "2024-01-15")}


def test_post_fact_ignores_views(spark):
    t = engagement_tables(spark)
    out = facts.build_fact_post_fix(t, RUN_TS)
    assert out.columns == ["post_id", "total_like", "upload_at", "updated_at"]
    assert rows(out, ["post_id", "total_like"]) == [(1, 0)]


def test_music_fact_counts_only_music(spark):
    t = engagement_tables(spark)
    out = facts.build_fact_music_fix(t, RUN_TS)
    assert rows(out, ["music_id", "total_like", "view_count"]) == [(1, 1, 0)]


def test_consultation_facts_ties_and_status(spark):
    t = consultation_tables(spark)
    cols = ["id", "doctor_id", "user_id", "total_consultation", "updated_at"]
    doc = facts.build_fact_consultation_doctor_fix(t, RUN_TS)
    assert rows(doc, cols) == [(3, 10, 100, 3, dt.datetime(2024, 1, 15, 9))]
    usr = facts.build_fact_consultation_user_fix(t, RUN_TS)
    assert rows(usr, cols) == sorted([
        (3, 10, 100, 2, dt.datetime(2024, 1, 15, 9)),
        (2, 10, 101, 1, dt.datetime(2024, 1, 15, 9)),
        (6, None, 102, 1, dt.datetime(2024, 1, 15, 7)),
    ], key=lambda r: tuple((x is None, x) for x in r))
    assert {r.uploaded_at for r in doc.collect()} == {dt.datetime(2024, 1, 16, 6)}


def test_settled_spend(spark):
    t = consultation_tables(spark)
    out = facts.build_fact_transaction_fix(t, RUN_TS)
    got = {r.user_id: (r.consultation_id, r.doctor_id, r.total_amount, r.updated_at)
           for r in out.collect()}
    assert got == {
        100: (5, 11, Decimal("150.50"), dt.datetime(2024, 1, 12)),
        101: (2, 10, Decimal("50.00"), None),
        102: (6, None, Decimal("0.00"), dt.datetime(2024, 1, 11)),
    }
    assert dict(out.dtypes)["total_amount"] == "decimal(38,2)"


def test_rating_fact_null_wins_and_all_null_mean(spark):
    t = consultation_tables(spark)
    out = facts.build_fact_rating_fix(t, RUN_TS)
    got = {r.doctor_id: (r.id, r.user_id, r.avg_rating, r.updated_at) for r in out.collect()}
    assert got == {
        10: (2, 101, 4.5, dt.datetime(2024, 1, 12)),
        11: (4, 100, None, dt.datetime(2024, 1, 9)),
        12: (6, 100, 1.5, None),
    }


def test_mood_lookup_keeps_every_mood(spark):
    t = mood_tables(spark)
    out = dimensions.build_dim_user_moods(t)
    assert out.columns == ["user_mood_id", "user_id", "moods_name", "date"]
    assert rows(out, ["user_mood_id", "moods_name", "date"]) == [
        (1, "Calm ", dt.datetime(2024, 1, 15)), (2, None, dt.datetime(2024, 1, 14)),
        (3, None, None)]


def test_empty_events_give_zero_counts(spark):
    t = engagement_tables(spark)
    t["reactions"] = t["reactions"].limit(0)
    out = facts.build_fact_article_fix(t, RUN_TS)
    assert rows(out, ["article_id", "total_like", "view_count"]) == [
        (1, 0, 0), (2, 0, 0), (3, 0, 0)]
    none = facts.build_fact_consultation_doctor_fix(
        {"consultations": consultation_tables(spark)["consultations"]}, "2030-01-01 06:00:00")
    assert none.count() == 0


def test_mood_before_consultation_ties_and_misses(spark):
    from tests.fixtures import table, ts

    from starmart.plans import people

    moods = table(spark, "moods", [
        # user 1: two moods at the same time (greater id wins), one exactly at booking
        # time of consultation 11, one after it.
        {"id": 1, "user_id": 1, "mood_type_id": 1, "created_at": ts("2024-01-10 08:00:00")},
        {"id": 2, "user_id": 1, "mood_type_id": 2, "created_at": ts("2024-01-10 08:00:00")},
        {"id": 3, "user_id": 1, "mood_type_id": 7, "created_at": ts("2024-01-12 09:30:00")},
        {"id": 4, "user_id": 1, "mood_type_id": 1, "created_at": ts("2024-01-13 00:00:00")},
        {"id": 5, "user_id": None, "mood_type_id": 1, "created_at": ts("2024-01-01")},
    ])
    mood_types = table(spark, "mood_types", [{"id": 1, "name": "calm"}, {"id": 2, "name": "sad"}])
    consultations = table(spark, "consultations", [
        {"id": 10, "user_id": 1, "doctor_id": 5, "created_at": ts("2024-01-11 10:00:00")},
        {"id": 11, "user_id": 1, "doctor_id": 5, "created_at": ts("2024-01-12 09:30:00")},
        {"id": 12, "user_id": 1, "doctor_id": 6, "created_at": ts("2024-01-09 23:59:59")},
        {"id": 13, "user_id": None, "doctor_id": 6, "created_at": ts("2024-01-20")},
        {"id": 14, "user_id": 2, "doctor_id": 6, "created_at": ts("2024-01-20")},
    ])
    out = people.build_mood_before_consultation(
        {"moods": moods, "mood_types": mood_types, "consultations": consultations})
    assert rows(out, ["consultation_id", "mood_id", "moods_name", "hours_before"]) == [
        (10, 2, "sad", 26.0), (11, 3, None, 0.0), (12, None, None, None),
        (13, None, None, None), (14, None, None, None)]
