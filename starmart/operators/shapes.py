"""The table shapes that the star schema is made of.

* ``dimension``: a renamed, optionally cleansed copy of an entity table, one
  row per source row.
* ``daily_activity``: one row per entity for one business day, zero when idle
  (a dense daily fact).
* ``summarize_with_latest`` (in :mod:`starmart.operators.aggregates`): per
  key, measures plus the latest row's columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_day
from starmart.operators.aggregates import distinct_keys, once_per_id
from starmart.operators.joins import join_spine
from starmart.operators.project import project_columns


def dimension(source: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """A dimension: ``mapping`` gives output columns in order (name -> source or expression)."""
    return project_columns(source, mapping)


def day_events(events: DataFrame, day: dt.date, content_type: str,
               ts: str = "updated_at") -> DataFrame:
    """Reactions on one content type whose ``ts`` lies on ``day``, once per reaction id.

    The day and type filters run before the de-duplication, so only that
    day's rows are shuffled; copies of a reaction are identical, so they fall
    on the same day.
    """
    rows = events.where((F.col("content_type") == content_type)
                        & in_day(ts, day)
                        & F.col("content_id").isNotNull())
    return once_per_id(rows.select("id", "content_id", "action"))


def daily_activity(entities: DataFrame, key: str, events: DataFrame,
                   measures: Mapping[str, Column]) -> DataFrame:
    """One row per distinct entity id with conditional counts of its events.

    ``events`` carries ``content_id``; ``measures`` maps each output count to
    a predicate over an event row. All counts come from one aggregation (so
    likes never multiply views) and an entity without events gets zeros.
    Events for ids that are not entities drop out in the spine join.
    """
    spine = distinct_keys(entities, "id", key)
    counts = (events.groupBy(F.col("content_id").alias(key))
              .agg(*[F.count_if(pred).alias(name) for name, pred in measures.items()]))
    return join_spine(spine, [counts], key, fill=list(measures))

