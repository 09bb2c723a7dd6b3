"""Column expressions: text cleansing, run clock and calendar, casts."""

from starmart.functions.casts import fill_zero, safe_ratio, to_nullable_int
from starmart.functions.dates import (
    DEFAULT_RUN_TS,
    RunDates,
    date_literal,
    date_to_string,
    in_day,
    month_start,
    parse_day,
    parse_ts,
    run_dates,
    to_day,
    to_timestamp_ntz,
    ts_literal,
    week_start,
)
from starmart.functions.text import (
    WHITESPACE_CLASS,
    clean_address,
    clean_alphanumeric,
    clean_letters,
    normalise_email,
)

__all__ = [
    "DEFAULT_RUN_TS",
    "RunDates",
    "WHITESPACE_CLASS",
    "clean_address",
    "clean_alphanumeric",
    "clean_letters",
    "date_literal",
    "date_to_string",
    "fill_zero",
    "in_day",
    "month_start",
    "normalise_email",
    "parse_day",
    "parse_ts",
    "run_dates",
    "safe_ratio",
    "to_day",
    "to_nullable_int",
    "to_timestamp_ntz",
    "ts_literal",
    "week_start",
]
