"""Sources: folder discovery, declared schemas, schema checks, JDBC."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.schemas import OPTIONAL_SOURCE_DDL, SOURCE_DDL, source_schema
from starmart.sources import (
    JdbcSource,
    ParquetFolderSource,
    app_source,
    copy_in_ranges,
    scan_table,
)


def test_folder_discovery_limits_to_app_tables(spark, sf001):
    names = app_source(spark, sf001).list_tables()
    assert names == sorted([*SOURCE_DDL, *OPTIONAL_SOURCE_DDL])
    everything = ParquetFolderSource(spark, sf001).list_tables()
    assert "lineitem" in everything and set(names) <= set(everything)


def test_scan_selects_declared_columns(spark, sf001):
    df = scan_table(app_source(spark, sf001), "reactions")
    assert df.schema == source_schema("reactions")


def test_jdbc_round_trip_with_embedded_derby(spark):
    url = "jdbc:derby:memory:starmart_src;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, "article", i % 3, "like", 10 + i, dt.datetime(2024, 1, 15, 8), None)
            for i in range(1, 51)]
    df = spark.createDataFrame(
        rows, "ID bigint, CONTENT_TYPE string, CONTENT_ID bigint, ACTION string, "
              "USER_ID bigint, UPDATED_AT timestamp_ntz, DELETED_AT timestamp_ntz")
    df.write.mode("overwrite").options(**props).jdbc(url, "FEED")
    src = JdbcSource(spark, url, props,
                     list_query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'",
                     partition_column="id", num_partitions=4)
    assert "FEED" in src.list_tables()
    back = src.read("FEED")
    assert back.rdd.getNumPartitions() == 4
    got = back.agg(F.count(F.lit(1)), F.sum("ID")).first()
    assert (got[0], got[1]) == (50, sum(range(1, 51)))
    assert dict(back.dtypes)["UPDATED_AT"] == "timestamp_ntz"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_ranges_hold_similar_numbers_of_rows(spark):
    url = "jdbc:derby:memory:starmart_uneven;create=true"
    ids = [*range(1, 301), *(10**15 + 7 * k for k in range(500))]
    spark.createDataFrame([(i,) for i in ids], "ID bigint").write.mode("overwrite").options(**DERBY).jdbc(url, "FAR")
    back = JdbcSource(spark, url, DERBY, num_partitions=8).read("FAR")
    sizes = [r[0] for r in back.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1))).select("count(1)").collect()]
    assert sum(sizes) == 800 and 4 <= len(sizes) <= 8 and max(sizes) <= 200
    assert sorted(r.ID for r in back.collect()) == ids


def test_jdbc_tables_are_read_as_of_one_moment(spark):
    """Rows keep the times between which they were valid; a change after the moment appears in neither table."""
    url = "jdbc:derby:memory:starmart_moment;create=true"
    as_of = "SELECT * FROM {table} WHERE SINCE <= 5 AND UNTIL > 5"
    for name in ("BOOKINGS", "PAYMENTS"):
        rows = [(1, 0, 9), (2, 3, 5), (2, 5, 7), (3, 6, 9)]
        spark.createDataFrame(rows, "ID bigint, SINCE int, UNTIL int").write.mode("overwrite").options(**DERBY).jdbc(url, name)
    source = JdbcSource(spark, url, DERBY, num_partitions=3, as_of=as_of)
    for name in ("BOOKINGS", "PAYMENTS"):
        assert sorted(map(tuple, source.read(name).collect())) == [(1, 0, 9), (2, 5, 7)]


def test_copy_in_balanced_ranges(spark, scratch_dir):
    for number, ids in enumerate([[], [5], [3] * 4, [*range(90), *(10**15 + k * k for k in range(300))], [-(10**12), 0, 10**12]]):
        df = spark.createDataFrame([(i, f"row {i}") for i in ids], "id bigint, v string")
        report = copy_in_ranges(df, f"{scratch_dir}/{number}", 6).orderBy("range_no").collect()
        assert [r.range_no for r in report] == list(range(1, len(report) + 1)) and len(report) <= 6
        assert sum(r.rows for r in report) == len(ids)
        for r in report:
            own = [i for i in ids if r.first_id <= i <= r.last_id]
            assert (len(own), sum(own)) == (r.rows, int(r.id_sum)) and (r.rows <= max(1, 2 * len(ids) / 6) or r.first_id == r.last_id)
        copy = spark.read.schema("id bigint, v string").parquet(f"{scratch_dir}/{number}").drop("range_no")
        assert sorted(copy.collect()) == sorted(df.collect())
