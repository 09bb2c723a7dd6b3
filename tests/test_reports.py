"""Reports, reconciliation and account matching on small tables."""

from __future__ import annotations

import random

import pytest

from starmart.operators.groups import linked_groups
from starmart.plans import reports
from starmart.plans.identities import build_same_person_accounts
from starmart.plans.reconcile import compare_tables
from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.fixtures import table, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["settled_revenue_cube", "doctor_peak_load"])
def test_report_matches_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    assert_same(getattr(reports, name)(spark, path), duck(path), getattr(reports, f"{name.upper()}_SQL"))


def test_peak_over_midnight_and_idle_days(spark):
    spans = [("2024-01-01 22:00:00", "2024-01-04 00:00:00"), ("2024-01-02 06:00:00", "2024-01-02 07:00:00"),
             ("2024-01-02 07:00:00", "2024-01-02 08:00:00"), ("2024-01-05 10:00:00", "2024-01-05 10:00:00")]
    rows = [{"id": k, "doctor_id": 1, "status": "done", "created_at": ts(a), "updated_at": ts(b)} for k, (a, b) in enumerate(spans)]
    found = {r.day.day: (r.peak, r.peak_at, r.busy_hours) for r in
             reports.build_doctor_peak_load(table(spark, "consultations", rows)).collect()}
    assert found == {1: (1, ts("2024-01-01 22:00:00"), 2.0), 2: (2, ts("2024-01-02 06:00:00"), 24.0), 3: (1, ts("2024-01-03"), 24.0)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_accounts_equal_a_comparison_of_all_pairs(spark):
    """Names and addresses from few letters, so that many lie one edit apart; all made up."""
    rng = random.Random(6)
    rows = [{"id": k, "name": "".join(rng.choices("ab", k=rng.randint(0, 5))) or None,
             "address": "".join(rng.choices("cd", k=rng.randint(1, 7))),
             "email": rng.choice([None] * 30 + ["a@x.example", "A@X.example "])} for k in range(90)]
    group = {r["id"]: r["id"] for r in rows}

    def linked(x, y):
        named = x["name"] and y["name"] and distance(x["name"], y["name"]) <= 1 and distance(x["address"], y["address"]) <= 1
        return named or (x["email"] and y["email"])

    links = [(x["id"], y["id"]) for x in rows for y in rows if linked(x, y)]
    for _ in rows:
        for a, b in links:
            group[a] = min(group[a], group[b])
    shown = [r | {"name": r["name"] and " ".join(r["name"]).upper() + " 7"} for r in rows]
    found = {r.user_id: (r.person_id, r.accounts) for r in build_same_person_accounts(table(spark, "users", shown)).collect()}
    assert found == {k: (g, list(group.values()).count(g)) for k, g in group.items()}


def test_groups_along_a_chain_and_around_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(200, 260)] + [(7, 7)]
    found = {r.node: r.least for r in linked_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 5 for k in [5, *range(200, 260)]} | {7: 7}
    assert linked_groups(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_differences_between_built_and_published_rows(spark):
    schema = "id bigint, `a.b` string, c boolean"
    built = spark.createDataFrame([(1, "x", True), (2, "x", None), (3, None, True), (4, "x", True)], schema)
    published = spark.createDataFrame([(1, "x", True), (1, "x", True), (2, "X", True), (3, None, True), (9, None, None)], schema)
    assert sorted(map(tuple, compare_tables(built, published).collect())) == [
        (1, "repeated", None), (2, "changed", "a.b,c"), (4, "missing", None), (9, "extra", None)]
