"""The bucketed as-of join and sessionisation equal brute-force answers.

Times cluster around midnight so that sessions and matches cross day and hour buckets.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.asof import asof_latest
from starmart.schemas import schema_of

MIDNIGHT = dt.datetime(2024, 1, 16)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Minutes around midnight; steps of 10 minutes make exact 30-minute gaps common.
offset = st.integers(-9, 160).map(lambda k: dt.timedelta(minutes=10 * k - 60))


EVENTS = schema_of("id BIGINT, user_id BIGINT, content_type STRING, content_id BIGINT, "
                   "updated_at TIMESTAMP_NTZ")


LEFT = schema_of("rid BIGINT, k BIGINT, lt TIMESTAMP_NTZ")
RIGHT = schema_of("rid2 BIGINT, k BIGINT, rt TIMESTAMP_NTZ")


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.one_of(st.none(), offset)), max_size=15),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 2)), st.one_of(st.none(), offset)),
                max_size=15))
def test_asof_matches_brute_force(spark, lefts, rights):
    lrows = [(i, k, None if o is None else MIDNIGHT + o) for i, (k, o) in enumerate(lefts)]
    rrows = [(100 + i, k, None if o is None else MIDNIGHT + o) for i, (k, o) in enumerate(rights)]
    out = asof_latest(spark.createDataFrame(lrows, LEFT), spark.createDataFrame(rrows, RIGHT),
                      ["k"], "lt", "rt", "rid2", ["rid2"])
    got = {r.rid: (r.match.rid2 if r.match else None) for r in out.collect()}
    want = {}
    for rid, k, lt in lrows:
        cands = [(rt, r2) for r2, rk, rt in rrows
                 if rk is not None and rk == k and rt is not None and lt is not None and rt <= lt]
        want[rid] = max(cands)[1] if cands else None
    assert got == want


VALUES = schema_of("g BIGINT, v DOUBLE")


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)),
                          st.one_of(st.none(), st.integers(0, 400).map(lambda x: x / 7))),
                max_size=40),
       st.sampled_from([0.5, 1.0, 10.0]))
def test_exact_median_matches_brute_force(spark, rows, width):
    import statistics

    from starmart.operators.aggregates import exact_median

    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, VALUES), ["g"], "v",
                                               bucket_width=width).collect()}
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: statistics.median(vs) for g, vs in groups.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9


def test_exact_median_with_many_ties(spark):
    import statistics

    from starmart.operators.aggregates import exact_median

    # Group 1 is hot: most values repeat inside one bucket. Group 2 has an even
    # count whose two middle values sit in different buckets.
    rows = ([(1, 30.0)] * 500 + [(1, 30.5)] * 499 + [(1, 2.0), (1, 90.0), (1, None)]
            + [(2, 1.0), (2, 5.0), (2, 7.25), (2, 40.0)] + [(None, 3.0)])
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, VALUES), ["g"], "v")
           .collect()}
    want = {g: statistics.median([v for k, v in rows if k == g and v is not None]) for g in (1, 2)}
    assert got == want
