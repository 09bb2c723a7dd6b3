"""Numeric coercions used by the dimension and fact builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_nullable_int(c: Column | str) -> Column:
    """Coerce a value to ``BIGINT``; unparseable input becomes null.

    Integral values such as ``3`` or ``"3.0"`` give 3, junk text gives null, and
    a value with a fraction (``3.7``) raises instead of being silently rounded
    or truncated. Parsing goes through ``DECIMAL(38,18)`` so that text and
    numbers follow the same rule.
    """
    d = _col(c).try_cast("decimal(38,18)")
    return (
        F.when(d.isNull(), F.lit(None).cast("bigint"))
        .when(d != F.floor(d), F.raise_error(F.lit("value has a fraction, not an integer")).cast("bigint"))
        .otherwise(d.cast("bigint"))
    )


def fill_zero(c: Column | str) -> Column:
    """Replace a missing count or amount with 0."""
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        n.cast("double") / d.cast("double")
    )
