"""Which consultations count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Consultation statuses that count as a real booking. Matching is exact:
# 'Done', ' done' and null are not valid.
VALID_CONSULTATION_STATUSES = ("done", "active", "incoming")
# Consultation payment status that means the booking was paid.
SETTLED_PAYMENT_STATUS = "settlement"


def is_valid_consultation(status: Column | str = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(list(VALID_CONSULTATION_STATUSES))


def valid_consultations(consultations: DataFrame) -> DataFrame:
    """Consultations whose status is exactly 'done', 'active' or 'incoming'."""
    return consultations.where(is_valid_consultation("status"))
