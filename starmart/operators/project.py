"""Projections: select-and-rename, drop-and-rename, run stamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select columns in the given output order, renaming or computing each.

    ``mapping`` maps each output name to a source column name or a column
    expression. Every row is kept.
    """
    cols = [
        (F.col(src) if isinstance(src, str) else src).alias(out)
        for out, src in mapping.items()
    ]
    return df.select(*cols)


def stamp_run(df: DataFrame, stamps: Mapping[str, Column]) -> DataFrame:
    """Add constant run columns (run date, business day, load time)."""
    return df.withColumns(dict(stamps))
