"""Versioned tables: all of a publication or nothing, retries, compaction and concurrent writers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.sinks import Warehouse, sink_publish, sink_replace_run


def rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "k bigint")


def failing(spark):
    """A table whose rows cannot be computed."""
    return spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("k"))


def found(target, *names):
    return {n: sorted(r.k for r in target.read(n).collect()) for n in names}


def test_a_failed_publication_changes_nothing_and_can_be_retried(spark, scratch_dir):
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    sink_publish({"dim_a": rows(spark, 1, 2), "fact_b": rows(spark, 5), "dim_c": rows(spark, 7)}, target, "day 1")
    before = target.folder.latest()
    second = {"dim_a": rows(spark, 3), "fact_b": rows(spark, 6), "dim_c": rows(spark, 8)}
    with pytest.raises(Exception, match="made to fail"):
        sink_publish(second | {"dim_c": failing(spark)}, target, "day 2")
    assert found(target, "dim_a", "fact_b", "dim_c") == {"dim_a": [1, 2], "fact_b": [5], "dim_c": [7]}
    for _ in range(2):  # repeated after a success that the caller didn't hear of
        sink_publish(second, target, "day 2")
    assert found(target, "dim_a", "fact_b", "dim_c") == {"dim_a": [3], "fact_b": [5, 6], "dim_c": [8]}
    assert sorted(r.k for r in target.folder.read("dim_a", version=before).collect()) == [1, 2]


def test_a_failed_replacement_keeps_the_run(spark, scratch_dir):
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    sink_replace_run(rows(spark, 1), target, "h", "2024-01-16")
    with pytest.raises(Exception, match="made to fail"):
        sink_replace_run(failing(spark), target, "h", "2024-01-16")
    assert found(target, "h") == {"h": [1]} and target.runs("h") == {"2024-01-16"}


def test_replacing_runs_of_catalog_tables(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS starmart_runs_test")
    target = Warehouse(spark, database="starmart_runs_test")
    sink_replace_run(rows(spark, 1, 2), target, "h", "2024-01-16")
    sink_replace_run(rows(spark, 3), target, "h", "2024-01-17")
    sink_replace_run(rows(spark, 4), target, "h", "2024-01-16")
    assert found(target, "h") == {"h": [3, 4]}
    sink_replace_run(rows(spark), target, "h", "2024-01-17")
    assert found(target, "h") == {"h": [4]}
