"""Grouped aggregates, including the fused "total plus latest row" shape.

Group keys that are null are dropped before grouping: a null doctor or user
gives no row. All aggregates here are algebraic (count, sum, mean, max_by),
so Spark computes them in a partial phase before the shuffle; a key that
holds a large share of the rows sends one partial row per map task, not all
of its rows, to the reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def distinct_keys(df: DataFrame, col: str, name: str) -> DataFrame:
    """The distinct values of an entity id, as a spine for dense facts."""
    return df.select(F.col(col).alias(name)).distinct()


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse re-delivered copies: rows with the same id are identical, keep one.

    Because copies are identical, a ``distinct`` over the selected columns
    keeps exactly one row per ``key``; it plans as a hash aggregate (no sort)
    and its shuffle hashes the event id with the other columns, which spreads
    evenly however skewed the content keys are. Select only the columns a
    job needs and filter first, so only those rows and columns are shuffled.
    """
    if key not in df.columns:
        raise ValueError(f"once_per_id needs the {key} column")
    return df.distinct()


def latest_order(ts: str, tiebreak: str, null_wins: bool) -> Column:
    """Ordering key for "latest row": greatest ``ts``, ties by greatest ``tiebreak``.

    With ``null_wins`` a null timestamp ranks after every timestamp (so it is
    the latest); otherwise it ranks before every timestamp.
    """
    flag = F.col(ts).isNull() if null_wins else F.col(ts).isNotNull()
    return F.struct(flag.alias("o0"), F.col(ts).alias("o1"), F.col(tiebreak).alias("o2"))


def summarize_with_latest(df: DataFrame, keys: Sequence[str],
                          measures: Mapping[str, Column], order: Column,
                          carry: Mapping[str, str]) -> DataFrame:
    """Per group: some measures plus whole columns of the group's latest row.

    One ``groupBy`` computes the measures and ``max_by(struct(carry), order)``
    together, so the plan has one shuffle and a partial aggregation phase.
    ``carry`` maps output names to source columns of the latest row. Null
    group keys give no row.
    """
    payload = F.struct(*[F.col(src).alias(out) for out, src in carry.items()])
    aggs = [c.alias(n) for n, c in measures.items()]
    grouped = (_not_null(df, keys).groupBy(*keys)
               .agg(*aggs, F.max_by(payload, order).alias("__latest")))
    return grouped.select(*keys, *measures.keys(),
                          *[F.col("__latest")[out].alias(out) for out in carry])


def latest_row(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Each key's latest whole row, chosen by ``order`` (see :func:`latest_order`).

    Implemented as ``max_by`` over the whole row so it aggregates partially
    before the shuffle instead of sorting every row of a hot key in one task.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    grouped = _not_null(df, keys).groupBy(*keys).agg(F.max_by(row, order).alias("__row"))
    return grouped.select(*[F.col("__row")[c].alias(c) for c in cols])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, bucket_width: float = 1.0,
                 out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    No group's values are gathered in one place: rows are first reduced to the
    distinct values of each group with their counts. A running count over
    buckets of ``bucket_width`` locates the bucket(s) holding the middle
    rank(s), and only the values of those buckets are ranked, each bucket in
    its own window partition. Null values are ignored.
    """
    keys = list(keys)
    rows = _not_null(df, keys).where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("__v"))
    values = rows.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")).withColumn(
        "__b", F.floor(F.col("__v") / F.lit(bucket_width)))
    hist = values.groupBy(*keys, "__b").agg(F.sum("__c").alias("__c"))
    wb = Window.partitionBy(*keys).orderBy("__b")
    hist = hist.withColumns({
        "__hi": F.sum("__c").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__n": F.sum("__c").over(Window.partitionBy(*keys)),
    }).withColumn("__lo", F.col("__hi") - F.col("__c"))
    # Middle ranks (1-based): k1 = ceil(n / 2), k2 = floor(n / 2) + 1.
    hist = hist.withColumns({
        "__k1": F.floor((F.col("__n") + 1) / 2),
        "__k2": F.floor(F.col("__n") / 2) + 1,
    })
    needed = hist.where(
        ((F.col("__k1") > F.col("__lo")) & (F.col("__k1") <= F.col("__hi")))
        | ((F.col("__k2") > F.col("__lo")) & (F.col("__k2") <= F.col("__hi"))))
    picked = values.join(needed.select(*keys, "__b", "__lo", "__k1", "__k2"), [*keys, "__b"])
    wr = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Ranks held by each distinct value: (__vlo, __vhi].
    ranked = picked.withColumn("__vhi", F.col("__lo") + F.sum("__c").over(wr)).withColumn(
        "__vlo", F.col("__vhi") - F.col("__c"))

    def holds(k: str) -> Column:
        return (F.col(k) > F.col("__vlo")) & (F.col(k) <= F.col("__vhi"))

    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(holds("__k1"), F.col("__v")))
          + F.max(F.when(holds("__k2"), F.col("__v")))) / 2).alias(out))
