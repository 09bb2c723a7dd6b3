"""Live bookings and payments, matched by state that is kept for each consultation.

Both feeds go into one keyed state, so bookings and payments may come in any order,
and a payment can wait for its consultation. The state lives in RocksDB and is saved
with every micro-batch: a job that stops and resumes gives the same results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions.dates import instant_to_ntz, ntz_to_instant
from starmart.operators.filters import SETTLED_PAYMENT_STATUS, VALID_CONSULTATION_STATUSES
from starmart.schemas import schema_of
from starmart.session import run_folder
from starmart.streaming.jobs import StreamPaths, feed, run_until_caught_up

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How long a booking may stay unpaid.
TIME_LIMIT = dt.timedelta(hours=2)
#: How far behind the newest row a row of the same feed may come in.
LATENESS = "10 minutes"


def _start(rows: DataFrame, paths: StreamPaths, once: bool) -> StreamingQuery:
    """Append the rows to ``paths.table``; keyed state needs RocksDB, whatever the session uses otherwise."""
    spark = rows.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = rows.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
        return writer.format("parquet").option("path", paths.table).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _read(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(paths.table)


# ---------------------------------------------------------------------------
# Bookings that nobody paid in time
# ---------------------------------------------------------------------------

UNPAID_SCHEMA = schema_of(
    "consultation_id BIGINT, user_id BIGINT, doctor_id BIGINT, due_at TIMESTAMP_NTZ, attempts BIGINT")


class _UnpaidBookings(StatefulProcessor):
    """Holds a consultation's booking and payments until the booking is paid or due."""

    def __init__(self, limit: dt.timedelta):
        self.limit = limit // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.booking = handle.getValueState("booking", "due long, user_id long, doctor_id long, over boolean")
        self.payments = handle.getValueState("payments", "at array<long>, settled array<boolean>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Each access to the state is a call out of the worker, so a consultation that is paid gets by with few.
        booking = self.booking.get()
        if booking and booking[3]:
            return iter(())
        known, at, settled = booking is not None, [], []
        for row in rows:
            if not row.is_booking:
                at.append(row.micros)
                settled.append(row.settled)
            elif not booking:
                booking = (row.micros + self.limit, row.user_id, row.doctor_id, False)
        earlier = self.payments.get()
        if earlier:
            at, settled = (list(old) + new for old, new in zip(earlier, (at, settled)))
        if booking and any(s and t <= booking[0] for t, s in zip(at, settled)):
            self.booking.update((*booking[:3], True))
            if earlier:
                self.payments.clear()
            return iter(())
        if booking and not known:
            self.booking.update(booking)
            self.handle.registerTimer(booking[0] // 1000 + 1)
        if at:
            self.payments.update((at, settled))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due, user_id, doctor_id, over = self.booking.get()
        if over:
            return
        payments = self.payments.get()
        if payments:
            self.payments.clear()
        attempts = sum(t <= due for t in payments[0]) if payments else 0
        self.booking.update((due, user_id, doctor_id, True))
        yield Row(consultation_id=key[0], user_id=user_id, doctor_id=doctor_id, due=due, attempts=attempts)

    def close(self) -> None:
        pass


def _events(rows: DataFrame, time: str, key: str, **columns) -> DataFrame:
    """Rows of one feed with their time as the clock of the stream."""
    names = {"is_booking": "boolean", "settled": "boolean", "user_id": "long", "doctor_id": "long"}
    at = ntz_to_instant(time)
    return rows.where(F.col(time).isNotNull()).select(
        F.col(key).alias("consultation_id"), at.alias("at"), F.unix_micros(at).alias("micros"),
        *(columns.get(n, F.lit(None)).cast(kind).alias(n) for n, kind in names.items())).withWatermark("at", LATENESS)


def start_unpaid_bookings(spark: SparkSession, bookings: str, payments: str, paths: StreamPaths,
                          limit: dt.timedelta = TIME_LIMIT, max_files: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Report each booking that has no settled payment ``limit`` after it was made.

    Follows the feeds of consultations and transactions in the folders ``bookings``
    and ``payments``. A booking is reported once, when both feeds have passed its due
    time; payments made before the booking count too, later ones change nothing. Rows
    without an id only tell how late it is, so a feed without news can send one.
    """
    made = _events(feed(spark, bookings, "consultations", max_files), "created_at", "id", is_booking=F.lit(True),
                   user_id=F.col("user_id"), doctor_id=F.col("doctor_id"))
    paid = _events(feed(spark, payments, "transactions", max_files), "updated_at", "consultation_id",
                   is_booking=F.lit(False), settled=F.coalesce(F.col("status") == "settlement", F.lit(False)))
    # Naming the time keeps this filter above the watermarks, so that rows without an id move the clock.
    named = F.when(F.col("at").isNotNull(), F.col("consultation_id")).isNotNull()
    found = made.union(paid).where(named).groupBy("consultation_id").transformWithState(
        _UnpaidBookings(limit), "consultation_id long, user_id long, doctor_id long, due long, attempts long",
        "Append", "EventTime")
    return _start(found.select("consultation_id", "user_id", "doctor_id", instant_to_ntz(
        F.timestamp_micros("due")).alias("due_at"), "attempts"), paths, once)


def read_unpaid_bookings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read(spark, paths, UNPAID_SCHEMA)


# ---------------------------------------------------------------------------
# Settled spend that follows both feeds
# ---------------------------------------------------------------------------

SPEND_CHANGES_SCHEMA = schema_of("user_id BIGINT, amount DECIMAL(38,2), transactions BIGINT")


class _SpendChanges(StatefulProcessor):
    """Holds what was paid for a consultation, and which user that is credited to now."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "paid", "cents long, payments long, version long, user_id long, settled boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        old = self.state.get() if self.state.exists() else (0, 0, None, None, False)
        cents, payments, version, user_id, settled = old
        for row in rows:
            if not row.is_booking:
                cents, payments = cents + row.cents, payments + 1
            elif version is None or row.version >= version:
                version, user_id, settled = row.version, row.user_id, row.settled
        self.state.update((cents, payments, version, user_id, settled))
        before, now = (old[3] if old[4] else None, *old[:2]), (user_id if settled else None, cents, payments)
        if before != now:
            for (user, amount, number), sign in ((before, -1), (now, 1)):
                if user is not None and number:
                    yield Row(user_id=user, cents=sign * amount, transactions=sign * number)

    def close(self) -> None:
        pass


def start_spend_changes(spark: SparkSession, bookings: str, payments: str, paths: StreamPaths,
                        max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Follow the settled spend of each user as payments arrive and consultations change.

    A payment waits in the state until its consultation is valid and settled, and is
    taken back if the consultation stops being so or moves to another user. Of several
    rows of a consultation, the one with the latest ``updated_at`` holds.
    """
    valid = F.col("status").isin(*VALID_CONSULTATION_STATUSES) & (F.col("payment_status") == SETTLED_PAYMENT_STATUS)
    made = feed(spark, bookings, "consultations", max_files).select(
        F.col("id").alias("consultation_id"), F.lit(True).alias("is_booking"), F.lit(0).cast("long").alias("cents"),
        F.coalesce(F.unix_micros(ntz_to_instant("updated_at")), F.lit(-(1 << 62))).alias("version"), "user_id",
        F.coalesce(valid, F.lit(False)).alias("settled"))
    paid = feed(spark, payments, "transactions", max_files).select(
        "consultation_id", F.lit(False).alias("is_booking"), F.coalesce(F.col("price") * 100, F.lit(0)).cast("long").alias("cents"),
        F.lit(None).cast("long").alias("version"), F.lit(None).cast("long").alias("user_id"), F.lit(False).alias("settled"))
    changes = made.union(paid).where("consultation_id is not null").groupBy("consultation_id").transformWithState(
        _SpendChanges(), "user_id long, cents long, transactions long", "Append", "None")
    amount = (F.col("cents").cast("decimal(36,0)") / 100).cast("decimal(38,2)")
    return _start(changes.select("user_id", amount.alias("amount"), "transactions"), paths, once)


def read_settled_spend(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each user's settled spend: the sum of all changes so far."""
    return _read(spark, paths, SPEND_CHANGES_SCHEMA).groupBy("user_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"), F.sum("transactions").alias("transactions")).where(
        "transactions > 0")


def stream_spend_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled spend per user from the consultations and payments under ``source_dir``, read as feeds."""
    paths = StreamPaths(run_folder(spark, "stream_spend_changes"))
    run_until_caught_up(start_spend_changes(
        spark, f"{source_dir}/consultations.parquet", f"{source_dir}/transactions.parquet", paths))
    return read_settled_spend(spark, paths)
