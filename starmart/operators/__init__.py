"""Reusable DataFrame operators for star-schema loads."""

from starmart.operators.aggregates import (
    distinct_keys,
    latest_order,
    latest_row,
    once_per_id,
    summarize_with_latest,
)
from starmart.operators.filters import (
    SETTLED_PAYMENT_STATUS,
    VALID_CONSULTATION_STATUSES,
    is_valid_consultation,
    valid_consultations,
)
from starmart.operators.joins import join_lookup, join_spine
from starmart.operators.project import project_columns, stamp_run
from starmart.operators.sets import replace_run_in_history
from starmart.operators.shapes import daily_activity, day_events, dimension
from starmart.operators.windows import top_n_per_group

__all__ = [
    "SETTLED_PAYMENT_STATUS",
    "VALID_CONSULTATION_STATUSES",
    "daily_activity",
    "day_events",
    "dimension",
    "distinct_keys",
    "is_valid_consultation",
    "join_lookup",
    "join_spine",
    "latest_order",
    "latest_row",
    "once_per_id",
    "project_columns",
    "replace_run_in_history",
    "stamp_run",
    "summarize_with_latest",
    "top_n_per_group",
    "valid_consultations",
]
