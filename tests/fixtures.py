"""Small tables built by the tests, with the odd rows the jobs must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import source_schema

RUN_TS = "2024-01-16 06:00:00"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    text = text.strip()
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table with its declared schema; missing columns are null."""
    schema = source_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def engagement_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Both day boundaries, a soft-deleted like, an orphan, a null key, a null
    timestamp, a re-delivered copy, a view counted on posts and an idle article."""
    articles = table(spark, "articles", [{"id": 1}, {"id": 2}, {"id": 3}])
    r = [
        (1, "article", 1, "like", "2024-01-15 00:00:00", None),
        (2, "article", 1, "like", "2024-01-15 23:59:59.999999", "2024-01-15 23:59:59.999999"),
        (3, "article", 1, "like", "2024-01-16 00:00:00", None),
        (4, "article", 2, "like", "2024-01-14 23:59:59", None),
        (5, "article", 9, "like", "2024-01-15 10:00:00", None),
        (6, "article", None, "like", "2024-01-15 10:00:00", None),
        (7, "article", 2, "like", None, None),
        (8, "article", 1, "view", "2024-01-15 09:00:00", None),
        (9, "article", 2, "view", "2024-01-15 08:00:00", None),
        (10, "article", 2, "view", "2024-01-15 08:00:00", None),
        (10, "article", 2, "view", "2024-01-15 08:00:00", None),
        (11, "music", 1, "like", "2024-01-15 08:00:00", None),
        (12, "post", 1, "view", "2024-01-15 08:00:00", None),
        (13, "Article", 3, "like", "2024-01-15 08:00:00", None),
    ]
    reactions = table(spark, "reactions", [
        {"id": i, "content_type": ct, "content_id": cid, "action": a, "user_id": 100,
         "created_at": ts("2024-01-01"), "updated_at": ts(u), "deleted_at": ts(d)}
        for i, ct, cid, a, u, d in r])
    posts = table(spark, "posts", [{"id": 1, "created_at": ts("2024-01-01")}])
    musics = table(spark, "musics", [{"id": 1, "created_at": ts("2024-01-01")}])
    stories = table(spark, "stories", [{"id": 5, "created_at": ts("2024-01-01")}])
    return {"articles": articles, "reactions": reactions, "posts": posts, "musics": musics,
            "stories": stories}


def consultation_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """A tie on the latest time, an excluded status, wrong case, another day, a null doctor."""
    c = [
        (1, 10, 100, "done", "settlement", "2024-01-15 08:00:00"),
        (2, 10, 101, "active", "settlement", "2024-01-15 09:00:00"),
        (3, 10, 100, "incoming", "pending", "2024-01-15 09:00:00"),
        (4, 10, 100, "rejected", "settlement", "2024-01-15 12:00:00"),
        (5, 11, 100, "done", "settlement", "2024-01-14 10:00:00"),
        (6, None, 102, "done", "settlement", "2024-01-15 07:00:00"),
        (7, 11, 101, "Done", "settlement", "2024-01-15 11:00:00"),
    ]
    consultations = table(spark, "consultations", [
        {"id": i, "doctor_id": d, "user_id": u, "status": s, "payment_status": p,
         "created_at": ts("2024-01-01"), "updated_at": ts(t)} for i, d, u, s, p, t in c])
    tr = [
        (1, 1, "100.00", "settlement", "2024-01-10"),
        (2, 5, "50.50", "failed", "2024-01-12"),
        (3, 3, "70.00", "settlement", "2024-01-13"),
        (4, 4, "80.00", "settlement", "2024-01-14"),
        (5, 2, "20.00", "settlement", None),
        (6, 2, "30.00", "settlement", "2024-01-15"),
        (7, 6, None, "settlement", "2024-01-11"),
        (8, 99, "10.00", "settlement", "2024-01-15"),
        (0, 1, "0.00", "settlement", "2024-01-12"),
    ]
    transactions = table(spark, "transactions", [
        {"id": i, "consultation_id": c, "price": Decimal(p) if p else None, "status": s,
         "created_at": ts("2024-01-01"), "updated_at": ts(t)} for i, c, p, s, t in tr])
    ra = [
        (1, 100, 10, 5, "2024-01-10"),
        (2, 101, 10, 4, "2024-01-12"),
        (3, 102, 10, None, "2024-01-11"),
        (4, 100, 11, None, "2024-01-09"),
        (5, 100, None, 3, "2024-01-15"),
        (6, 100, 12, 1, None),
        (7, 101, 12, 2, "2024-01-15"),
    ]
    ratings = table(spark, "ratings", [
        {"id": i, "user_id": u, "doctor_id": d, "rate": r, "created_at": ts("2024-01-01"),
         "updated_at": ts(t)} for i, u, d, r, t in ra])
    return {"consultations": consultations, "transactions": transactions, "ratings": ratings}


def mood_tables(spark: SparkSession) -> dict[str, DataFrame]:
    moods = table(spark, "moods", [
        {"id": 1, "user_id": 100, "mood_type_id": 1, "date": dt.date(2024, 1, 15)},
        {"id": 2, "user_id": 100, "mood_type_id": 9, "date": dt.date(2024, 1, 14)},
        {"id": 3, "user_id": 101, "mood_type_id": None, "date": None},
    ])
    mood_types = table(spark, "mood_types", [
        {"id": 1, "name": "Calm ", "deleted_at": ts("2024-01-02")}])
    return {"moods": moods, "mood_types": mood_types}
