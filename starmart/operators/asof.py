"""As-of join: attach to each left row the latest right row at or before it.

Left and right rows of the same key are merged into one time-ordered stream
and the latest right row seen is carried forward; no pairs of rows are
formed. To keep a busy key from landing whole in one task, time is cut into
clock buckets (hours by default):

1. the latest right row of each (key, bucket) is found by a partial aggregate;
2. for each (key, bucket) holding left rows, the latest right row of the
   *earlier* buckets is carried forward over a window of bucket rows, whose
   size is bounded by the calendar, not by the row count;
3. within each (key, bucket), left rows and that bucket's right rows are
   merged, seeded with step 2's row, and the latest right row is carried
   forward.

A window partition therefore never holds more than one key's single hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, right_tiebreak: str, payload: Sequence[str],
                out: str = "match", bucket: str = "hour") -> DataFrame:
    """Left rows with ``out``: a struct of ``payload`` from the right row of the same keys
    with the greatest ``right_ts`` (ties: greatest ``right_tiebreak``) not after ``left_ts``.

    ``out`` is null when no right row qualifies. Right rows at exactly the
    left row's time qualify. Rows with a null key or time never match; left
    rows with a null time are kept with a null match.
    """
    keys = list(keys)
    pay = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(F.col(right_ts), F.col(right_tiebreak))
    valid = F.col(right_ts).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    rsel = right.where(valid).select(
        *keys, F.col(right_ts).alias("__t"), rank.alias("__rank"), pay.alias("__pay"))
    rsel = rsel.withColumn("__day", F.date_trunc(bucket, "__t"))
    lcols = left.columns
    lsel = left.withColumn("__t", F.col(left_ts)).withColumn("__day",
                                                             F.date_trunc(bucket, "__t"))

    # 1. Latest right row per key and bucket.
    per_day = rsel.groupBy(*keys, "__day").agg(
        F.max_by(F.struct("__rank", "__pay"), F.col("__rank")).alias("__last"))
    # 2. Latest right row of the buckets before each left bucket.
    left_days = lsel.where(F.col("__day").isNotNull()).select(*keys, "__day").distinct()
    day_rows = (left_days.select(*keys, "__day", F.lit(0).alias("__k"),
                                 F.lit(None).cast(per_day.schema["__last"].dataType)
                                 .alias("__last"))
                .unionByName(per_day.withColumn("__k", F.lit(1))))
    w_days = (Window.partitionBy(*keys).orderBy("__day", "__k")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (day_rows.withColumn("__prev", F.last("__last", ignorenulls=True).over(w_days))
              .where((F.col("__k") == 0) & F.col("__prev").isNotNull())
              .select(*keys, "__day", "__prev"))
    # 3. Merge within each key and bucket: the seed row, then right and left rows by time.
    seed = before.select(*keys, "__day", F.lit(None).cast("timestamp_ntz").alias("__t"),
                         F.lit(0).alias("__kind"), F.col("__prev.__rank").alias("__rank"),
                         F.col("__prev.__pay").alias("__pay"))
    rights = rsel.select(*keys, "__day", F.col("__t").cast("timestamp_ntz").alias("__t"),
                         F.lit(1).alias("__kind"), "__rank", "__pay")
    lefts = lsel.select(*keys, "__day", F.col("__t").cast("timestamp_ntz").alias("__t"),
                        F.lit(2).alias("__kind"),
                        F.lit(None).cast(rsel.schema["__rank"].dataType).alias("__rank"),
                        F.lit(None).cast(rsel.schema["__pay"].dataType).alias("__pay"),
                        F.struct(*[F.col(c) for c in lcols]).alias("__left"))
    stream = (seed.withColumn("__left", F.lit(None).cast(lefts.schema["__left"].dataType))
              .unionByName(rights.withColumn(
                  "__left", F.lit(None).cast(lefts.schema["__left"].dataType)))
              .unionByName(lefts))
    w = (Window.partitionBy(*keys, "__day")
         .orderBy(F.col("__t").asc_nulls_first(), "__kind", "__rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stream.withColumn("__m", F.last("__pay", ignorenulls=True).over(w))
    matched = carried.where(F.col("__kind") == 2).select(
        *[F.col("__left")[c].alias(c) for c in lcols], F.col("__m").alias(out))
    return matched
