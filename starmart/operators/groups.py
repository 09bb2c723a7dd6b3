"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import run_folder


def _staged(df: DataFrame) -> DataFrame:
    path = run_folder(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, least)``: the smallest node that each linked node of ``links(a, b)`` reaches.

    Every round, a node takes the smallest value among its neighbours' and then the
    value of that node, so values travel twice as far each time. Rounds are written
    to the run folder, and a node with many links sends one minimum per task.
    """
    both = _staged(links.union(links.select("b", "a")).toDF("node", "near").distinct())
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    while True:
        least = _staged(least)
        further = least.select(F.col("node").alias("least"), F.col("least").alias("further"))
        jumped = least.join(further, "least").select("node", F.col("further").alias("near_least"))
        seen = both.join(jumped.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("near_least").alias("seen"))
        after = _staged(least.join(seen, "node").select(
            "node", F.least("least", "seen").alias("least"), (F.col("seen") < F.col("least")).alias("moved")))
        least = after.select("node", "least")
        if after.where("moved").isEmpty():
            return least
