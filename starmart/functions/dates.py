"""Run clock and calendar expressions.

A run is identified by one ``run_ts`` supplied by the caller, never read from
the wall clock, so a run that crosses midnight still sees one day. The run
date ``R`` is the date of ``run_ts``; the business day ``D`` is ``R - 1``.
Day windows are half-open ranges ``[D 00:00, D+1 00:00)`` on ``TIMESTAMP_NTZ``
columns, which Spark pushes into the Parquet scan as range filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The run timestamp used when a caller does not pass one: a morning run whose
# business day lies inside the activity period of the operational tables.
DEFAULT_RUN_TS = "2024-01-16 06:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a run timestamp given as text, datetime or date."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def parse_day(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


@dataclass(frozen=True)
class RunDates:
    """The run timestamp, run date and business day of one run."""

    run_ts: dt.datetime
    run_date: dt.date
    business_day: dt.date

    @property
    def run_ts_col(self) -> Column:
        return ts_literal(self.run_ts)

    @property
    def day_start(self) -> Column:
        return ts_literal(dt.datetime.combine(self.business_day, dt.time()))

    @property
    def day_end(self) -> Column:
        return ts_literal(dt.datetime.combine(self.business_day + dt.timedelta(days=1), dt.time()))


def run_dates(run_ts: str | dt.datetime | dt.date) -> RunDates:
    """Derive the run date and the business day (the day before) of a run."""
    ts = parse_ts(run_ts)
    return RunDates(ts, ts.date(), ts.date() - dt.timedelta(days=1))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def to_timestamp_ntz(c: Column | str) -> Column:
    """Date or text to a zone-less timestamp; a date becomes its midnight."""
    return _col(c).cast("timestamp_ntz")


def to_day(c: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def date_to_string(c: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date of a timestamp."""
    return F.trunc(F.to_date(_col(c)), "week")


def in_day(c: Column | str, day: dt.date) -> Column:
    """True when a timestamp lies in ``[day 00:00, day+1 00:00)``; null never qualifies."""
    start = ts_literal(dt.datetime.combine(day, dt.time()))
    end = ts_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    col = _col(c)
    return (col >= start) & (col < end)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(c: Column | str) -> Column:
    """Read a zone-less wall-clock time as the same clock reading in UTC (``TIMESTAMP``).

    Streaming watermarks and windows need ``TIMESTAMP``; going through epoch
    microseconds keeps hour and day boundaries where the wall clock has them,
    whatever the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column | str) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
