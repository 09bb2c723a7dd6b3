"""Stored copies and facts kept current from changes, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from starmart.plans.changes import apply_changes, read_alltime_facts, read_copy, refresh_alltime_facts
from starmart.plans.corrections import COUNTS, correct_days
from starmart.plans.facts import build_fact_rating_fix, build_fact_transaction_fix
from starmart.schemas import source_schema
from starmart.sinks import Warehouse
from tests.fixtures import table

DAY = dt.datetime(2024, 1, 15, 12)


def test_changes_in_any_order_give_the_newest_rows(spark, scratch_dir):
    rng = random.Random(4)
    log = [(k, f"v{version}", version, version % 3 == 2) for k in range(40) for version in range(rng.randint(1, 6))]
    log += rng.sample(log, 50) + [(None, "no key", 9, False)]
    rng.shuffle(log)
    newest = {}
    for k, text, version, deleted in log:
        if k is not None:
            newest[k] = max(newest.get(k, (-1,)), (version, deleted, text))
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    batches = [log[:60], log[60:61], [], log[61:], log[:60]]  # the first comes again at the end
    for batch in batches:
        apply_changes(target, "t", spark.createDataFrame(batch, "id bigint, v string, version int, deleted boolean"), buckets=4)
    assert sorted(map(tuple, read_copy(target, "t").collect())) == sorted(
        (k, text) for k, (_, deleted, text) in newest.items() if not deleted)


def test_only_touched_buckets_are_rewritten(spark, scratch_dir):
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    rows = "id bigint, version int, deleted boolean"
    apply_changes(target, "t", spark.createDataFrame([(k, 1, False) for k in range(100)], rows), buckets=8)
    before = {p["value"]: p["folder"] for p in target.folder.latest().tables["t"]["parts"]}
    apply_changes(target, "t", spark.createDataFrame([(7, 2, True)], rows), buckets=8)
    after = {p["value"]: p["folder"] for p in target.folder.latest().tables["t"]["parts"]}
    assert len(before) == 8 and sum(before[k] != after[k] for k in before) == 1
    assert read_copy(target, "t").count() == 99


def test_refreshed_facts_equal_a_rebuild(spark, scratch_dir):
    rng = random.Random(8)

    def at():
        return rng.choice([None, DAY, DAY + dt.timedelta(hours=rng.randint(1, 90))])

    def rows(name, ids):
        made = {
            "consultations": lambda k: {"doctor_id": rng.choice([1, 2, None]), "user_id": rng.choice([1, 2, 3, 4, None]),
                                        "status": rng.choice(["done", "rejected"]), "payment_status": rng.choice(["settlement", "deny"])},
            "transactions": lambda k: {"consultation_id": rng.choice([*range(25), None]), "price": rng.choice([None, Decimal(5), Decimal("10.50")]), "updated_at": at()},
            "ratings": lambda k: {"user_id": 1, "doctor_id": rng.choice([1, 2, 3, None]), "rate": rng.choice([None, 1, 5]), "updated_at": at()}}
        return {k: {"id": k} | made[name](k) for k in ids}

    names = ("transactions", "consultations", "ratings")
    now = {name: rows(name, range(20)) for name in names}
    changes = now
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    for _ in range(4):
        refresh_alltime_facts(target, {n: table(spark, n, list(changes[n].values())) for n in names}, buckets=3)
        whole = {n: table(spark, n, list(now[n].values())) for n in names}
        spend = {(r.user_id, r.consultation_id, r.total_amount, r.updated_at) for r in build_fact_transaction_fix(whole).collect()}
        rating = {(r.doctor_id, r.id, r.avg_rating, r.updated_at) for r in build_fact_rating_fix(whole).collect()}
        found = read_alltime_facts(target).collect()
        assert {(r.party_id, r.last_id, r.total_amount, r.updated_at) for r in found if r.grain == "user"} == spend
        assert {(r.party_id, r.last_id, r.avg_rating, r.updated_at) for r in found if r.grain == "doctor"} == rating
        assert len(found) == len(spend) + len(rating)
        changes = {n: rows(n, rng.sample(range(30), 3)) for n in names}
        now = {n: now[n] | changes[n] for n in names}


def test_late_reactions_rewrite_only_their_days(spark, scratch_dir):
    def reaction(k, day, action="view"):
        return {"id": k, "content_type": "article", "content_id": 1, "action": action, "updated_at": DAY + dt.timedelta(days=day)}

    reactions = table(spark, "reactions", [reaction(1, 0), reaction(2, 0), reaction(3, 1), reaction(3, 1), reaction(4, 0, "like"),
                                           reaction(5, 0), reaction(6, 5)])
    hour = dt.timedelta(hours=1)
    arrived = [(1, DAY), (2, DAY + 18 * hour), (3, DAY + 25 * hour), (3, DAY + 90 * hour), (4, DAY + 17 * hour), (6, None)]
    deliveries = spark.createDataFrame([(n, *r) for n, r in enumerate(arrived)], "id bigint, reaction_id bigint, arrived_at timestamp_ntz")
    target = Warehouse(spark, root=f"{scratch_dir}/wh")
    # A run at 06:00 counts what came before it: reaction 2 comes at 06:00 sharp and waits for the next one.
    assert [correct_days(target, reactions, deliveries, f"2024-01-{d} 06:00:00") for d in (16, 17, 17, 18, 20)] == [
        ["2024-01-15"], ["2024-01-15", "2024-01-16"], [], [], []]
    found = {r.day: (r.likes, r.views, r.first_likes, r.first_views, r.corrected_on) for r in target.read(COUNTS).collect()}
    assert found == {"2024-01-15": (1, 2, 1, 1, dt.date(2024, 1, 17)), "2024-01-16": (0, 1, 0, 1, None)}
    assert source_schema("reactions") == reactions.schema
