"""The research extract gives nobody away, and erasure removes exactly what it should."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F
from tests.compare import duck, normalise
from tests.conftest import data_root
from tests.fixtures import table

from starmart.plans import privacy
from starmart.plans.common import read_tables

SECRET = b"made up for the test"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_extract_matches_sql(spark, which):
    folder = os.path.join(data_root(), which)
    tables = read_tables(spark, folder, ["consultations", "users", "doctors"])
    out = privacy.deidentify_consultations(tables, SECRET)
    want = duck(folder).sql(privacy.DEIDENTIFIED_CONSULTATIONS_SQL).fetchall()
    want = [(hmac.new(SECRET, str(r[0]).encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in want]
    assert out.columns == ["patient_key", "month", "specialist", "age_band", "gender", "status"]
    rows = out.select("patient_key", "month", "specialist", "age_band", "gender", "status").collect()
    assert rows and normalise(rows) == normalise(want)
    patients = {}
    for r in rows:
        patients.setdefault((r.age_band, r.gender, r.specialist), set()).add(r.patient_key)
    assert min(map(len, patients.values())) >= privacy.MIN_PATIENTS


def test_extract_needs_a_secret_and_keeps_it_out_of_the_plan(spark, sf0001):
    tables = read_tables(spark, sf0001, ["consultations", "users", "doctors"])
    with pytest.raises(ValueError):
        privacy.deidentify_consultations(tables, b"")
    plan = privacy.deidentify_consultations(tables, SECRET)._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()


def test_erasure(spark, scratch_dir):
    rows = {
        "users": [{"id": 1}, {"id": 2}, {"id": 2}, {"id": None}],
        "posts": [{"id": 10, "user_id": 1}, {"id": 11, "user_id": 2}, {"id": None, "user_id": 1}],
        "moods": [{"id": 1, "user_id": 1}, {"id": 2, "user_id": None}],
        "consultations": [{"id": 5, "user_id": 1, "complaint_id": 7}, {"id": 6, "user_id": 2, "complaint_id": 7},
                          {"id": 8, "user_id": 3, "complaint_id": None}],
        "ratings": [],
        "reactions": [{"id": 1, "user_id": 2, "content_type": "post", "content_id": 10},
                      {"id": 2, "user_id": 2, "content_type": "Post", "content_id": 10},
                      {"id": 3, "user_id": 2, "content_type": "article", "content_id": 10},
                      {"id": 4, "user_id": 2, "content_type": "post", "content_id": None},
                      {"id": 5, "user_id": 1, "content_type": "music", "content_id": 1}],
        "transactions": [{"id": 1, "consultation_id": 5}, {"id": 2, "consultation_id": 6},
                         {"id": 3, "consultation_id": None}, {"id": 4, "consultation_id": 8}],
        "complaints": [{"id": 7}, {"id": 9}],
    }
    tables = {name: table(spark, name, r) for name, r in rows.items()}
    asked = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id bigint")
    report = privacy.erase_users(spark, tables, asked, f"{scratch_dir}/first").collect()
    assert {r.table_name: (r.rows_erased, r.rows_left, int(r.id_sum_left)) for r in report} == {
        "users": (1, 3, 4), "posts": (2, 1, 11), "moods": (1, 1, 2), "consultations": (2, 1, 6),
        "ratings": (0, 0, 0), "reactions": (2, 3, 9), "transactions": (2, 2, 5), "complaints": (1, 1, 9)}
    left = {name: spark.read.parquet(f"{scratch_dir}/first/{name}") for name in tables}
    assert left["reactions"].schema == tables["reactions"].schema
    again = privacy.erase_users(spark, left, asked, f"{scratch_dir}/second").collect()
    assert all(r.rows_erased == 0 for r in again)


def test_rows_without_a_reference_spread_over_tasks(spark):
    rows = [{"id": k, "user_id": 1 if k == 5 else None} for k in range(400)]
    asked = spark.createDataFrame([(1,)], "id bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flagged = table(spark, "moods", rows).transform(privacy._is_in(asked, "user_id", "erased"))
        sizes = [r["count"] for r in flagged.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert [r.id for r in flagged.where("erased").collect()] == [5]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 400 and max(sizes) < 200
