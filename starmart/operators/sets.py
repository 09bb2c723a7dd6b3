"""Set operations over fact histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_run_in_history(history: DataFrame, batch: DataFrame, run_col: str,
                           run_value: str, keys: list[str]) -> DataFrame:
    """Merge a run's batch into a history.

    Rows of ``history`` whose ``run_col`` equals ``run_value`` are removed (null
    run values stay), the batch is appended, and one row is kept per
    ``keys`` + ``run_col``, preferring the batch row and otherwise any one of
    identical copies.
    """
    kept = history.where(~F.col(run_col).eqNullSafe(F.lit(run_value)))
    both = (kept.withColumn("__from_batch", F.lit(0))
            .unionByName(batch.withColumn("__from_batch", F.lit(1))))
    group = keys + [run_col]
    cols = [c for c in history.columns]
    row = F.struct(*[F.col(c) for c in cols if c not in group])
    best = both.groupBy(*group).agg(F.max_by(row, F.col("__from_batch")).alias("__row"))
    rest = [c for c in cols if c not in group]
    return best.select(*[F.col(c) for c in group], *[F.col("__row")[c].alias(c) for c in rest]) \
        .select(*cols)
