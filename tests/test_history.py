"""Dimension history: versions over successive snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans.history import load_snapshot, read_history

COLUMNS = "id bigint, fee bigint, city string"
DAYS = {
    "2024-01-31": [(1, 10, "a"), (2, 20, None), (3, 30, "c"), (None, 5, "x")],
    "2024-02-01": [(1, 10, "a"), (2, 21, None), (2, 21, None)],
    "2024-02-02": [(1, 10, "a"), (2, 21, None), (3, 30, "c")],
}


def test_versions_follow_the_snapshots(spark, scratch_dir):
    path = f"{scratch_dir}/history"

    def versions():
        schema = spark.createDataFrame([], COLUMNS).schema
        rows = read_history(spark, path, schema, "id").collect()
        return sorted(((r.id, r.fee, r.city, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in rows),
                      key=lambda r: (r[0], r[3]))

    for day, rows in DAYS.items():
        load_snapshot(spark, spark.createDataFrame(rows, COLUMNS), day, path, "id")
    expected = [
        (1, 10, "a", "2024-01-31", None),
        (2, 20, None, "2024-01-31", "2024-02-01"),
        (2, 21, None, "2024-02-01", None),
        (3, 30, "c", "2024-01-31", "2024-02-01"),
        (3, 30, "c", "2024-02-02", None),
    ]
    assert versions() == expected
    last = spark.createDataFrame(DAYS["2024-02-02"], COLUMNS)
    load_snapshot(spark, last, dt.date(2024, 2, 2), path, "id")
    assert versions() == expected
    load_snapshot(spark, last.where("id = 1"), "2024-02-02", path, "id")
    assert [v[:1] + v[3:] for v in versions()] == [
        (1, "2024-01-31", None), (2, "2024-01-31", "2024-02-01"), (2, "2024-02-01", "2024-02-02"),
        (3, "2024-01-31", "2024-02-01")]
    with pytest.raises(ValueError):
        load_snapshot(spark, last, "2024-02-01", path, "id")
