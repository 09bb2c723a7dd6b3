"""Properties over random small tables: counts add up, results do not depend on
partitioning, and the fused latest-row aggregate equals the window form."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.aggregates import latest_order, latest_row
from starmart.plans.facts import build_fact_article_fix
from starmart.schemas import source_schema

DAY = dt.datetime(2024, 1, 15)

reaction = st.tuples(
    st.integers(1, 40),                               # id (repeats are copies)
    st.sampled_from(["article", "music", "post"]),
    st.one_of(st.none(), st.integers(1, 6)),          # content id, some orphans
    st.sampled_from(["like", "view"]),
    st.one_of(st.none(), st.integers(-3, 30)),        # hour offset from the day start
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _tables(spark, rows):
    seen = {}
    for i, ct, cid, act, off in rows:
        seen.setdefault(i, (i, ct, cid, act, off))
    data = []
    for i, ct, cid, act, off in rows:
        i, ct, cid, act, off = seen[i]  # copies of an id are identical
        ts = None if off is None else DAY + dt.timedelta(hours=off)
        data.append((i, ct, cid, act, 1, DAY, ts, None))
    reactions = spark.createDataFrame(data, source_schema("reactions"))
    articles = spark.createDataFrame(
        [(k, None, None, None, None, DAY) for k in range(1, 5)], source_schema("articles"))
    return {"articles": articles, "reactions": reactions}, list(seen.values())


@SETTINGS
@given(st.lists(reaction, max_size=30))
def test_article_counts_add_up(spark, rows):
    tables, unique = _tables(spark, rows)
    out = build_fact_article_fix(tables, "2024-01-16 06:00:00").collect()
    assert len(out) == 4
    in_day = [u for u in unique if u[1] == "article" and u[2] in (1, 2, 3, 4)
              and u[4] is not None and 0 <= u[4] < 24]
    assert sum(r.total_like for r in out) == sum(1 for u in in_day if u[3] == "like")
    assert sum(r.view_count for r in out) == sum(1 for u in in_day if u[3] == "view")


@SETTINGS
@given(st.lists(reaction, max_size=30), st.integers(1, 7))
def test_partitioning_does_not_change_results(spark, rows, parts):
    tables, _ = _tables(spark, rows)
    base = sorted(build_fact_article_fix(tables, "2024-01-16 06:00:00").collect())
    tables["reactions"] = tables["reactions"].repartition(parts)
    assert sorted(build_fact_article_fix(tables, "2024-01-16 06:00:00").collect()) == base


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 5))),
                min_size=1, max_size=25))
def test_fused_latest_equals_window(spark, rows):
    data = [(i, k, None if h is None else DAY + dt.timedelta(hours=h))
            for i, (k, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k bigint, ts timestamp_ntz")
    fused = latest_row(df, ["k"], latest_order("ts", "id", null_wins=True))
    w = Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_first(), F.col("id").desc())
    ranked = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert sorted(fused.collect()) == sorted(ranked.collect())
