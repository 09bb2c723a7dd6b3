"""Equi-joins used by the star-schema builders.

Join strategy is left to Catalyst and adaptive execution, which switch a
sort-merge join to a broadcast hash join when a side proves small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import fill_zero


def join_lookup(df: DataFrame, lookup: DataFrame, fk: str, pk: str,
                cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Left-join a code table; unmatched or null keys get null looked-up columns.

    The lookup's key is assumed unique (it is an entity id), so the output
    has exactly one row per input row.
    """
    right = lookup.select(F.col(pk).alias("__lookup_key"),
                          *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(right, F.col(fk) == F.col("__lookup_key"), "left").drop("__lookup_key")


def join_spine(keys: DataFrame, measures: Sequence[DataFrame], key: str,
               fill: Sequence[str] = ()) -> DataFrame:
    """Left-join count tables to every key of a spine; listed counts become 0.

    Each measure table must already be aggregated to one row per key, so
    joining several never multiplies rows.
    """
    out = keys
    for m in measures:
        out = out.join(m, key, "left")
    if fill:
        out = out.withColumns({c: fill_zero(c) for c in fill})
    return out

