"""Shared plumbing of the jobs: reading the app's source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import app_source, scan_table

Tables = Mapping[str, DataFrame]


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read the named source tables under ``source_dir`` with their declared schemas."""
    src = app_source(spark, source_dir)
    return {n: scan_table(src, n) for n in names}
