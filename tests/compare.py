"""Helpers comparing a Spark result with a DuckDB check query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starmart.schemas import OPTIONAL_SOURCE_DDL, SOURCE_DDL


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table under ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*SOURCE_DDL, *OPTIONAL_SOURCE_DDL]:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, check_columns: bool = True):
    """Assert the Spark DataFrame holds exactly the rows of ``sql`` in DuckDB."""
    rel = con.sql(sql)
    if check_columns:
        assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    got = normalise(spark_df.collect())
    want = normalise(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
