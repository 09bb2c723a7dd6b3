"""Publishing by prefix, table creation and per-run replacement."""

from __future__ import annotations

import pytest
from starmart.sinks import (
    Warehouse,
    read_runs,
    sink_create,
    sink_publish,
    sink_replace_run,
    write_mode_for,
)
from starmart.schemas import schema_of


def test_prefix_rule():
    assert write_mode_for("dim_users") == "overwrite"
    assert write_mode_for("fact_article_fix") == "append"
    assert write_mode_for("run_log") == "overwrite"


def test_publish_twice(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    tables = {"dim_x": df, "fact_x": df, "other": df}
    sink_publish(tables, target)
    sink_publish(tables, target)
    counts = {n: target.read(n).count() for n in tables}
    assert counts == {"dim_x": 2, "fact_x": 4, "other": 2}
    assert sorted(target.read("dim_x").collect()) == sorted(df.collect())


def test_create_only_when_missing(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "k bigint")
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    assert sink_create(df, target, "t") is True
    assert sink_create(df, target, "t") is False
    assert target.read("t").count() == 1


def test_catalog_warehouse(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS starmart_publish_test")
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    target = Warehouse(spark, database="starmart_publish_test")
    sink_publish({"fact_c": df, "dim_c": df}, target)
    sink_publish({"fact_c": df, "dim_c": df}, target)
    assert target.read("fact_c").count() == 4
    assert target.read("dim_c").count() == 2


SCHEMA = schema_of("k BIGINT, v BIGINT")


def test_replace_run_twice_equals_once(spark, scratch_dir):
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    day1 = spark.createDataFrame([(1, 10), (2, 20)], SCHEMA)
    day2 = spark.createDataFrame([(1, 11)], SCHEMA)
    sink_replace_run(day1, target, "h", "2024-01-16")
    sink_replace_run(day2, target, "h", "2024-01-17")
    once = sorted(read_runs(target, "h", SCHEMA).collect())
    sink_replace_run(day2, target, "h", "2024-01-17")
    assert sorted(read_runs(target, "h", SCHEMA).collect()) == once
    assert dict(read_runs(target, "h", SCHEMA).dtypes)["run_date"] == "string"


def test_replace_run_with_empty_batch_clears_the_date(spark, scratch_dir):
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    day1 = spark.createDataFrame([(1, 10)], SCHEMA)
    day2 = spark.createDataFrame([(2, 20)], SCHEMA)
    sink_replace_run(day1, target, "h", "2024-01-16")
    sink_replace_run(day2, target, "h", "2024-01-17")
    sink_replace_run(day2.limit(0), target, "h", "2024-01-17")
    got = read_runs(target, "h", SCHEMA).select("k", "run_date").collect()
    assert sorted(tuple(r) for r in got) == [(1, "2024-01-16")]


def test_folder_or_database_required(spark):
    with pytest.raises(ValueError):
        Warehouse(spark)
