"""Ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked 1..n without gaps.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a large group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
