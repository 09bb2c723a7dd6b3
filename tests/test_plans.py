"""Physical plans: filters reach the scan, no Python evaluation, one shuffle where promised."""

from __future__ import annotations

import re

from starmart.plans import consultations, engagement, facts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    text = formatted(facts.fact_article_fix(spark, sf001))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("updated_at" in line and "GreaterThanOrEqual" in line for line in scan), scan
    assert any("content_type" in line for line in scan), scan


def test_scan_reads_only_needed_columns(spark, sf001):
    text = formatted(facts.fact_article_fix(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    reaction_scan = [s for s in schemas if "content_type" in s]
    assert reaction_scan and all("deleted_at" not in s and "user_id" not in s
                                 for s in reaction_scan), reaction_scan


def test_no_python_evaluation(spark, sf001):
    for df in (facts.fact_transaction_fix(spark, sf001),
               engagement.top_content_daily(spark, sf001),
               consultations.doctor_scorecard(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def _exchanges(df) -> int:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_latest_row_facts_shuffle_once(spark, sf001):
    assert _exchanges(facts.fact_consultation_doctor_fix(spark, sf001)) == 1
    assert _exchanges(facts.fact_consultation_user_fix(spark, sf001)) == 1
    assert _exchanges(facts.fact_rating_fix(spark, sf001)) == 1


def test_latest_row_aggregates_partially(spark, sf001):
    text = plan(facts.fact_rating_fix(spark, sf001))
    assert "partial_max_by" in text or "partial_" in text
