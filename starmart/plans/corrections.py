"""Daily engagement counts that late reactions correct afterwards.

A reaction belongs to the day of its ``updated_at``, but may arrive days later, when
that day's run has long counted. The counts are stored by day; each call takes only
what arrived since the last one and rewrites only the days it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_ts, ts_literal
from starmart.operators.aggregates import once_per_id
from starmart.plans.common import read_tables
from starmart.session import run_folder
from starmart.sinks.warehouse import APPEND, OVERWRITE, Warehouse

#: Hour of the day at which the daily run starts.
RUN_HOUR = 6
COUNTS = "engagement_by_day"
STATE = "engagement_by_day_runs"
_KEYS = ["content_type", "content_id", "day"]


def arrivals(deliveries: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """``id`` and first arrival of the reactions that first arrived from ``since`` to before ``until``."""
    known = deliveries.where(F.col("arrived_at") < ts_literal(until))
    if since is not None:
        new = known.where(F.col("arrived_at") >= ts_literal(since)).select("reaction_id")
        known = known.join(new.distinct(), "reaction_id", "left_semi")
    first = known.groupBy(F.col("reaction_id").alias("id")).agg(F.min("arrived_at").alias("arrived_at"))
    return first if since is None else first.where(F.col("arrived_at") >= ts_literal(since))


def correct_days(target: Warehouse, reactions: DataFrame, deliveries: DataFrame, run_ts) -> list[str]:
    """Do all daily runs that are due up to the one at ``run_ts``; returns the days rewritten.

    A run counts what arrived before it started. Several missed runs are done
    together, with the same result as one after another, and a run that was done
    already changes nothing. Reactions count once per id, deleted ones and those
    for content that doesn't exist included. Reactions without content or time, and
    those that never arrived, don't count.
    """
    until = parse_ts(run_ts)
    since = parse_ts(target.read(STATE).first()["last_run"]) if target.exists(STATE) else None
    if since is not None and until <= since:
        return []
    rows = once_per_id(reactions.where("content_id is not null and updated_at is not null").select(
        "id", "content_type", "content_id", "action", "updated_at"))
    day, run = F.to_date("updated_at"), F.to_date(F.timestamp_add("HOUR", F.lit(24 - RUN_HOUR), "arrived_at"))
    rows = rows.join(arrivals(deliveries, since, until), "id").select(
        "content_type", "content_id", "action", day.alias("day"), run.alias("run"))
    like, view, in_time = F.col("action") == "like", F.col("action") == "view", F.col("run") <= F.date_add("day", 1)
    new = rows.groupBy(*_KEYS).agg(
        F.count_if(like).alias("likes"), F.count_if(view).alias("views"),
        F.count_if(like & in_time).alias("first_likes"), F.count_if(view & in_time).alias("first_views"),
        F.max(F.when(~in_time, F.col("run"))).alias("corrected_on")).withColumn("day", F.col("day").cast("string"))
    spark = reactions.sparkSession
    path = run_folder(spark, "correct_days")
    new.write.parquet(path)
    new = spark.read.schema(new.schema).parquet(path)
    days = sorted(r[0] for r in new.select("day").distinct().collect())
    if target.exists(COUNTS):
        stored = target.read(COUNTS).where(F.col("day").isin(days))
        new = stored.unionByName(new).groupBy(*_KEYS).agg(
            *(F.sum(c).alias(c) for c in ("likes", "views", "first_likes", "first_views")),
            F.max("corrected_on").alias("corrected_on"))
    state = spark.createDataFrame([(str(until),)], "last_run string")
    target.folder.publish({COUNTS: new.hint("rebalance", "day"), STATE: state}, {COUNTS: APPEND, STATE: OVERWRITE},
                          by={COUNTS: "day"}, replaced={COUNTS: days})
    return days


def late_day_corrections(spark: SparkSession, source_dir: str, days_per_call: int = 40) -> DataFrame:
    """Counts of every day after all corrections, and as its own run had counted it.

    Catches up with the whole feed under ``source_dir``, ``days_per_call`` daily runs at a time.
    """
    reactions = read_tables(spark, source_dir, ["reactions"])["reactions"]
    deliveries = spark.read.parquet(f"{source_dir}/reaction_deliveries.parquet")
    target = Warehouse(spark, root=run_folder(spark, "late_day_corrections") + "/warehouse")
    first, last = deliveries.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    first, last = (x or dt.datetime(1970, 1, 1) for x in (first, last))
    run = dt.datetime.combine(first.date(), dt.time(RUN_HOUR))
    while run <= last:
        run = min(run + dt.timedelta(days=days_per_call), dt.datetime.combine(last.date() + dt.timedelta(days=1), run.time()))
        correct_days(target, reactions, deliveries, run)
    if not target.exists(COUNTS):
        correct_days(target, reactions, deliveries, run)
    return target.read(COUNTS).select(
        "content_type", "content_id", F.col("day").cast("date").alias("day"), "likes", "views", "first_likes",
        "first_views", "corrected_on")


LATE_DAY_CORRECTIONS_SQL = """
WITH a AS (SELECT reaction_id AS id, CAST(min(arrived_at) + INTERVAL 18 HOUR AS DATE) AS run
           FROM reaction_deliveries WHERE arrived_at IS NOT NULL GROUP BY reaction_id),
r AS (SELECT DISTINCT id, content_type, content_id, action, CAST(updated_at AS DATE) AS day
      FROM reactions WHERE content_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT content_type, content_id, day, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like' AND run <= day + 1) AS first_likes,
       count(*) FILTER (WHERE action = 'view' AND run <= day + 1) AS first_views,
       max(run) FILTER (WHERE run > day + 1) AS corrected_on
FROM r JOIN a USING (id) GROUP BY ALL
"""
