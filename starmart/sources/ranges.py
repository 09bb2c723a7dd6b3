"""Ranges of ids with similar numbers of rows, however unevenly the ids are spread.

Borders come from counts over equally wide steps. Steps that hold many rows are
counted again in finer steps, so clusters of ids that lie far apart cost a few
small queries more, not one huge range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Steps counted in one query: what comes back to the driver.
STEPS = 1000

#: ``(rows, least id, greatest id)`` of each non-empty step, for ids from a to b in steps of a width.
Histogram = Callable[[int, int, int], list[tuple[int, int, int]]]


def balanced_ranges(histogram: Histogram, least: int, greatest: int, ranges: int) -> list[tuple[int, int]]:
    """At most ``ranges`` ranges (first id, last id) that hold all rows.

    None holds more than twice the mean, unless a single id does.
    """
    steps, todo = [], [(least, greatest)]
    total = None
    while todo:
        low, high = todo.pop()
        found = histogram(low, high, -(-(high - low + 1) // STEPS))
        total = total if total is not None else sum(n for n, _, _ in found)
        for n, first, last in found:
            if n * ranges > total and first < last:
                todo.append((first, last))
            else:
                steps.append((first, last, n))
    out, held = [], 0
    for first, last, n in sorted(steps):
        if held:
            out[-1] = (out[-1][0], last)
        else:
            out.append((first, last))
        held += n
        if held * ranges >= total:
            held = 0
    return out


def id_histogram(df: DataFrame, column: str) -> Histogram:
    """Counts over the ids of a DataFrame."""
    def count(low: int, high: int, width: int) -> list[tuple[int, int, int]]:
        rows = df.select(F.col(column).alias("id")).where(F.col("id").between(low, high))
        step = F.expr(f"(id - {low}L) div {width}L")
        found = rows.groupBy(step).agg(F.count(F.lit(1)), F.min("id"), F.max("id")).collect()
        return [tuple(r)[1:] for r in found]

    return count


def copy_in_ranges(df: DataFrame, folder: str, ranges: int, column: str = "id") -> DataFrame:
    """Copy all rows to ``folder``, split by ranges of an integer column, and report the ranges.

    Returns ``range_no``, ``first_id``, ``last_id``, ``rows`` and ``id_sum`` of each
    range as written; an empty table gives no row. Rows without an id go to the
    first range, and are not in ``id_sum``.
    """
    least, greatest = df.agg(F.min(column), F.max(column)).first()
    found = [] if least is None else balanced_ranges(id_histogram(df, column), least, greatest, ranges)
    later = [F.when(F.col(column) >= first, 1).otherwise(0) for first, _ in found[1:]]
    number = sum(later, F.lit(1)).cast("int")
    df.withColumn("range_no", number).hint("rebalance", "range_no").write.partitionBy("range_no").parquet(folder)
    schema = StructType([*df.schema.fields, StructField("range_no", IntegerType())])
    written = df.sparkSession.read.schema(schema).parquet(folder)
    return written.groupBy("range_no").agg(
        F.min(column).alias("first_id"), F.max(column).alias("last_id"), F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(column).cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum"))
