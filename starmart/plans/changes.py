"""Stored copies and all-time facts kept current from changed rows alone.

A stored copy holds one row per key, the newest version of it, deletions included.
It is split into buckets by a hash of the key, and a batch of changes rewrites only
the buckets that it touches. The all-time facts are kept beside slim copies of the
tables they come from: a refresh finds out which users or doctors the changed rows
belonged to before and belong to now, builds the facts of these anew from the copies
and publishes copies and facts together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DEFAULT_RUN_TS
from starmart.operators.aggregates import latest_row
from starmart.plans.facts import build_fact_rating_fix, build_fact_transaction_fix
from starmart.session import run_folder
from starmart.sinks.warehouse import APPEND, Warehouse

BUCKET = "bucket"
#: Parts of a stored copy; choose it once per table, so that a part holds a few files.
BUCKETS = 16


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def _staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the run folder, as several steps read it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _values(df: DataFrame, column: str) -> list[str]:
    return [r[0] for r in df.select(column).distinct().collect()]


def _merged(target: Warehouse, name: str, changes: DataFrame, key: str, version: str,
            buckets: int) -> tuple[DataFrame, list[str]]:
    """The new rows of the buckets that ``changes`` touch, and these buckets."""
    newest = latest_row(changes, [key], F.col(version)).withColumn(BUCKET, _bucket(key, buckets))
    newest = _staged(newest, "changes")
    touched = _values(newest, BUCKET)
    if target.exists(name):
        stored = target.read(name).where(F.col(BUCKET).isin(touched))
        newest = latest_row(stored.unionByName(newest), [key], F.col(version))
    return newest.hint("rebalance", BUCKET), touched


def apply_changes(target: Warehouse, name: str, changes: DataFrame, key: str = "id",
                  version: str = "version", deleted: str = "deleted", buckets: int = BUCKETS) -> None:
    """Bring the stored copy ``name`` up to date with a batch of change records.

    A record holds the whole row, its ``version`` and whether it was ``deleted``.
    Records may repeat, and come in any order, also over several batches: for each
    key the highest version seen so far holds. Deletions are remembered, so a late
    record never revives a deleted row. Records without a key are left out.
    """
    rows, touched = _merged(target, name, changes, key, version, buckets)
    target.replace_runs(rows, name, touched, BUCKET)


def read_copy(target: Warehouse, name: str, version: str = "version", deleted: str = "deleted") -> DataFrame:
    """The rows of a stored copy that are not deleted."""
    return target.read(name).where(~F.col(deleted)).drop(version, deleted, BUCKET)


# ---------------------------------------------------------------------------
# All-time facts
# ---------------------------------------------------------------------------

#: What the all-time facts need of each source table.
KEPT_COLUMNS = {
    "transactions": ["id", "consultation_id", "price", "payment_type", "bank", "status", "updated_at"],
    "consultations": ["id", "doctor_id", "user_id", "payment_status", "status"],
    "ratings": ["id", "user_id", "doctor_id", "rate", "updated_at"],
}
_REFRESH = "refresh"


class _Copies:
    """The slim copies before and after a refresh."""

    def __init__(self, target: Warehouse, changes: Mapping[str, DataFrame], buckets: int):
        number = target.folder.latest().number
        self.before, self.after, self.rows, self.touched = {}, {}, {}, {}
        for name, columns in KEPT_COLUMNS.items():
            changed = changes[name].select(*columns).withColumn(_REFRESH, F.lit(number).cast("bigint"))
            rows, touched = _merged(target, f"kept_{name}", changed, "id", _REFRESH, buckets)
            self.rows[name], self.touched[name] = _staged(rows, "refresh"), touched
            stored = target.read(f"kept_{name}") if target.exists(f"kept_{name}") else self.rows[name].limit(0)
            self.before[name] = stored
            self.after[name] = stored.where(~F.col(BUCKET).isin(touched)).unionByName(self.rows[name])

    def both(self, name: str, ids: DataFrame) -> DataFrame:
        """The rows with these ids as they were and as they are."""
        return self.before[name].join(ids, "id", "left_semi").unionByName(
            self.after[name].join(ids, "id", "left_semi"))


def _with_parties(target: Warehouse, name: str, fresh: DataFrame, parties: DataFrame, party: str,
                  buckets: int) -> tuple[DataFrame, list[str]]:
    """Fact rows of the touched buckets: stored ones of other parties, and the ``fresh`` ones."""
    touched = _values(parties.select(_bucket(party, buckets).alias(BUCKET)), BUCKET)
    fresh = fresh.withColumn(BUCKET, _bucket(party, buckets))
    if target.exists(name):
        stored = target.read(name).where(F.col(BUCKET).isin(touched))
        fresh = stored.join(parties, party, "left_anti").select(*fresh.columns).unionByName(fresh)
    return fresh.hint("rebalance", BUCKET), touched


def refresh_alltime_facts(target: Warehouse, changes: Mapping[str, DataFrame], run_ts=DEFAULT_RUN_TS,
                          buckets: int = BUCKETS) -> None:
    """Bring ``alltime_spend`` and ``alltime_rating`` up to date from added and changed source rows.

    ``changes`` has the present rows of ``transactions``, ``consultations`` and
    ``ratings`` that were added or changed since the last refresh; the first call
    gets all of them. The facts then equal ``fact_transaction_fix`` and
    ``fact_rating_fix`` built from the whole tables: what a changed row had
    contributed is taken back, for example when a consultation is no longer
    settled, and a user without any qualifying payment left has no row. Refreshing
    again with the same rows changes nothing. Folder warehouses only.
    """
    copies = _Copies(target, changes, buckets)
    payments = copies.both("transactions", changes["transactions"].select("id"))
    bookings = payments.select(F.col("consultation_id").alias("id")).union(changes["consultations"].select("id"))
    users = copies.both("consultations", bookings.distinct()).where("user_id is not null").select("user_id")
    users = _staged(users.distinct(), "refresh")
    doctors = copies.both("ratings", changes["ratings"].select("id")).where("doctor_id is not null")
    doctors = _staged(doctors.select("doctor_id").distinct(), "refresh")

    spend = build_fact_transaction_fix({
        "transactions": copies.after["transactions"],
        "consultations": copies.after["consultations"].join(users, "user_id", "left_semi")})
    rating = build_fact_rating_fix({"ratings": copies.after["ratings"].join(doctors, "doctor_id", "left_semi")}, run_ts)
    facts = {"alltime_spend": _with_parties(target, "alltime_spend", spend, users, "user_id", buckets),
             "alltime_rating": _with_parties(target, "alltime_rating", rating, doctors, "doctor_id", buckets)}
    tables = {f"kept_{n}": (copies.rows[n], copies.touched[n]) for n in KEPT_COLUMNS} | facts
    target.folder.publish({n: df for n, (df, _) in tables.items()}, dict.fromkeys(tables, APPEND),
                          by=dict.fromkeys(tables, BUCKET), replaced={n: t for n, (_, t) in tables.items()})


def read_alltime_facts(target: Warehouse) -> DataFrame:
    """Both facts in one table: ``grain`` 'user' with the spend, 'doctor' with the mean rating."""
    spend, rating = (target.read(n) for n in ("alltime_spend", "alltime_rating"))
    return spend.select(
        F.lit("user").alias("grain"), F.col("user_id").alias("party_id"), F.col("consultation_id").alias("last_id"),
        "total_amount", F.lit(None).cast("double").alias("avg_rating"), "updated_at").unionByName(rating.select(
            F.lit("doctor").alias("grain"), F.col("doctor_id").alias("party_id"), F.col("id").alias("last_id"),
            F.lit(None).cast("decimal(38,2)").alias("total_amount"), "avg_rating", "updated_at"))
