"""Dimension history: every version of an entity over successive daily snapshots.

A load stores only what changed since the snapshot before: versions that begin
and versions that end. Each load has a folder of its own, so older history is
never rewritten, and loading the latest snapshot again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart.functions.dates import date_literal, parse_day
from starmart.operators.aggregates import latest_row
from starmart.streaming.batches import BATCH, finished_batches, read_batches, write_batch

VALIDITY = [StructField("valid_from", DateType()), StructField("valid_to", DateType())]


def _versions(changes: DataFrame, key: str) -> DataFrame:
    return latest_row(changes, [key, "valid_from"], F.col(BATCH)).drop(BATCH)


def read_history(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """All versions, valid from ``valid_from`` until before ``valid_to`` (null: still valid).

    ``schema`` is that of the snapshots.
    """
    return _versions(read_batches(spark, path, StructType([*schema.fields, *VALIDITY])), key)


def load_snapshot(spark: SparkSession, snapshot: DataFrame, day, path: str, key: str) -> None:
    """Add the snapshot of ``day`` to the history at ``path``.

    An entity whose values all stay the same keeps its version. One that
    disappears ends its version, and gets a new one if it returns. The latest
    day can be loaded again, also with corrected rows; earlier days are refused.
    Rows without a key are left out; of several rows with one key, the greatest
    counts.
    """
    day = parse_day(day)
    number = day.year * 10000 + day.month * 100 + day.day
    if any(loaded > number for loaded in finished_batches(spark, path)):
        raise ValueError(f"the history already holds a snapshot later than {day}")
    columns = snapshot.columns
    schema = StructType([*snapshot.schema.fields, *VALIDITY])
    before = _versions(read_batches(spark, path, schema).where(F.col(BATCH) < number), key)
    before = before.where("valid_to is null").select(key, F.struct(*columns, "valid_from").alias("old"))
    now = (snapshot.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.max(F.struct(*columns)).alias("new")))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = now.join(before, key, "full").where(F.col("old").isNull() | F.col("new").isNull() | ~same)
    begun = F.struct(*[F.col(f"new.{c}").alias(c) for c in columns],
                     date_literal(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    ended = F.struct(*[F.col(f"old.{c}").alias(c) for c in [*columns, "valid_from"]],
                     date_literal(day).alias("valid_to"))
    rows = changed.select(F.explode(F.array_compact(F.array(
        F.when(F.col("new").isNotNull(), begun), F.when(F.col("old").isNotNull(), ended)))).alias("v"))
    write_batch(rows.select("v.*"), path, number)
