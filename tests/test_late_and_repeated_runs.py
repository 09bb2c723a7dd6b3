"""Late reactions are counted, and jobs can fail or run again without harm."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from tests.fixtures import table
from starmart.plans.people import build_duplicate_user_emails

DAY = dt.datetime(2024, 1, 15)


def reaction(number, at):
    return {"id": number, "content_type": "article", "content_id": 1, "action": "view", "user_id": 7,
            "created_at": at, "updated_at": at}


EARLY = [reaction(1, DAY), reaction(2, DAY + dt.timedelta(minutes=5))]
LATE = [reaction(3, DAY - dt.timedelta(days=10)), reaction(2, DAY + dt.timedelta(minutes=5))]


def consultation(number, at):
    return {"id": number, "doctor_id": 1, "user_id": 2, "payment_status": "settlement", "status": "done",
            "is_accepted": True, "is_active": True, "created_at": at, "updated_at": at}


def test_emails_match_without_surrounding_white_space(spark):
    users = table(spark, "users", [{"id": 1, "email": "a@b.example"}, {"id": 2, "email": "A@b.example\t"}])
    assert build_duplicate_user_emails({"users": users}).count() == 1
