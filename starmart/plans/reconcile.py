"""Comparing published tables with what their source gives now."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sinks.warehouse import Warehouse


def compare_tables(built: DataFrame, published: DataFrame) -> DataFrame:
    """``row_id``, ``problem`` and ``fields`` for each row that differs; the first column is the id.

    Both tables go through one aggregation by id. A column differs if its least and
    greatest value under an id do, with null as a value of its own.
    """
    key, *others = built.columns
    both = built.withColumn("__published", F.lit(False)).unionByName(published.withColumn("__published", F.lit(True)))
    value = {c: F.struct(F.col(f"`{c}`")) for c in others}
    differs = [(~F.min(v).eqNullSafe(F.max(v))).alias(f"__{k}") for k, v in enumerate(value.values())]
    rows = both.groupBy(F.col(f"`{key}`").alias("row_id")).agg(
        F.count_if(~F.col("__published")).alias("built"), F.count_if("__published").alias("published"), *differs)
    names = F.concat_ws(",", *(F.when(F.col(f"__{k}"), c) for k, c in enumerate(others)))
    problems = F.array_compact(F.array(
        F.when(F.col("published") == 0, "missing"), F.when(F.col("built") == 0, "extra"),
        F.when((F.col("built") > 0) & (F.col("published") > 0) & (names != ""), "changed"),
        F.when(F.col("published") > 1, "repeated")))
    return rows.select("row_id", names.alias("names"), F.explode(problems).alias("problem")).select(
        "row_id", "problem", F.when(F.col("problem") == "changed", F.col("names")).alias("fields"))


def reconcile(built: Mapping[str, DataFrame], target: Warehouse) -> DataFrame:
    """What the published tables lack, hold too much of or hold differently from the ``built`` ones.

    One row per table, id and problem: 'missing', 'extra', 'changed' (with the names
    of the differing columns) or 'repeated' (published more than once).
    """
    out = None
    for name, df in built.items():
        found = compare_tables(df, target.read(name)).select(F.lit(name).alias("table_name"), "row_id", "problem", "fields")
        out = found if out is None else out.unionByName(found)
    return out
