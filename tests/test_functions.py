"""Column functions: text cleansing, integer coercion, run clock."""

from __future__ import annotations

import datetime as dt

import pytest
from starmart.functions import (
    clean_address,
    clean_alphanumeric,
    clean_letters,
    run_dates,
    to_nullable_int,
)

CLEANSING_CASES = [
    (clean_letters, "dr. Siti-Nur, Sp.KJ", "dr SitiNur SpKJ"),
    (clean_letters, "José 2", "Jos "),
    (clean_letters, "123", ""),
    (clean_letters, "a\u00a0b\t!", "a\u00a0b\t"),
    (clean_letters, "x\u2003y\u3000z\u200b", "x\u2003y\u3000z"),
    (clean_letters, None, None),
    (clean_alphanumeric, "RS. Sehat (Lt. 2)", "RS Sehat Lt 2"),
    (clean_alphanumeric, "Lagu Pagi (feat. Ana) - Remix #2", "Lagu Pagi feat Ana  Remix 2"),
    (clean_address, "Jl. Mawar #12/B, RT-03", "Jl. Mawar 12B, RT03"),
    (clean_address, "Jl.\u2013Melati\t#4 ", "Jl.Melati\t4 "),
]


@pytest.mark.parametrize("fn,value,expected", CLEANSING_CASES)
def test_cleansing(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(fn("v").alias("c")).first()["c"]
    assert got == expected


def test_cleansing_is_idempotent(spark):
    values = [(v,) for _, v, _ in CLEANSING_CASES]
    df = spark.createDataFrame(values, "v string")
    for fn in (clean_letters, clean_alphanumeric, clean_address):
        once = df.select(fn("v").alias("c"))
        twice = once.select(fn("c").alias("c"))
        assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_whitespace_class_matches_python_whitespace(spark):
    # Every code point Python's str.isspace() accepts is kept, nothing else.
    points = [chr(c) for c in range(0x3100) if chr(c).isspace()]
    df = spark.createDataFrame([("".join(points),)], "v string")
    assert df.select(clean_letters("v")).first()[0] == "".join(points)


def test_to_nullable_int(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("junk",), (None,), ("-12",)], "v string")
    got = [r[0] for r in df.select(to_nullable_int("v")).collect()]
    assert got == [3, 3, None, None, -12]
    ints = spark.createDataFrame([(5,), (None,)], "v bigint")
    assert [r[0] for r in ints.select(to_nullable_int("v")).collect()] == [5, None]


def test_to_nullable_int_rejects_fraction(spark):
    df = spark.createDataFrame([("3.7",)], "v string")
    with pytest.raises(Exception):
        df.select(to_nullable_int("v")).collect()


def test_run_dates():
    rd = run_dates("2024-01-16 06:00:00")
    assert rd.run_date == dt.date(2024, 1, 16)
    assert rd.business_day == dt.date(2024, 1, 15)
    rd = run_dates(dt.datetime(2024, 3, 1, 0, 0))
    assert rd.business_day == dt.date(2024, 2, 29)


def test_ntz_instant_round_trip(spark):
    from starmart.functions.dates import instant_to_ntz, ntz_to_instant

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (None,)],
                               "t timestamp_ntz")
    back = df.select(instant_to_ntz(ntz_to_instant("t")).alias("b"), "t")
    assert all(r["b"] == r["t"] for r in back.collect())
