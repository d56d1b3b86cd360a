"""Backfill each streaming job from a data directory and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.model.operational import PAYMENTS, SESSIONS
from starloom.model.warehouse import DIM_CUSTOMER, DIM_DATE
from starloom.plans.warehouse.load import draft_load
from starloom.sources.inputs import (
    read_export,
    read_export_lines,
    read_change_feed,
    read_snapshot,
    read_table,
)
from starloom.sources.store import Store
from starloom.streaming import exports, mirrors, monitors
from starloom.streaming.backfill import backfill


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and return the per-file load log."""
    lines = read_export_lines(spark, data_dir)
    store = Store.fresh(spark, "staging")
    return exports.load_log(backfill(lines, exports.import_lines, store))


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated payments from the stream of export rows."""
    export_df = read_export(spark, data_dir)
    store = Store.fresh(spark, "payments")
    return backfill(export_df, exports.extract_payments, store)[exports.PAYMENTS]


def stream_track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a mirror of the sessions table with audit columns."""
    store = Store.fresh(spark, "sessions")
    store.save(
        sessions=mirrors.build_initial_mirror(read_table(spark, data_dir, SESSIONS))
    )
    job_factory = partial(mirrors.track_table, SESSIONS)
    return backfill(read_change_feed(spark, data_dir), job_factory, store)[
        SESSIONS.name
    ]


def stream_sync_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the customer dimension, assigning surrogate keys as new customers arrive."""
    store = Store.fresh(spark, "customers")
    draft_load(read_snapshot(spark, data_dir), store, [DIM_CUSTOMER]).publish()
    return backfill(read_change_feed(spark, data_dir), mirrors.sync_customers, store)[
        DIM_CUSTOMER.name
    ]


def stream_sync_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the date dimension, flagging dates added by the change feed with ``from_stream``."""
    store = Store.fresh(spark, "dates")
    initial_version = draft_load(
        read_snapshot(spark, data_dir), store, [DIM_DATE]
    ).publish()
    final_version = backfill(
        read_change_feed(spark, data_dir), mirrors.sync_dates, store
    )
    initial_dates = initial_version[DIM_DATE.name].select(
        "date_key", lit(False).alias("from_stream")
    )
    return (
        final_version[DIM_DATE.name]
        .join(initial_dates, "date_key", "left")
        .fillna({"from_stream": True})
    )


def stream_payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and delete payment facts from the change feed, never updating existing rows."""
    store = Store.fresh(spark, "payments")
    store.save(
        payment_facts=mirrors.build_initial_payment_facts(
            read_table(spark, data_dir, PAYMENTS)
        )
    )
    feed = read_change_feed(spark, data_dir)
    return backfill(feed, mirrors.keep_payment_facts, store)[mirrors.PAYMENT_FACTS]


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert, update and delete counts and delivery lag per table and hour."""
    store = Store.fresh(spark, "activity")
    return backfill(read_change_feed(spark, data_dir), monitors.watch_activity, store)[
        monitors.ACTIVITY
    ]


def stream_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new payment to its session if the session opened up to 24 hours earlier."""
    store = Store.fresh(spark, "pairs")
    return backfill(read_change_feed(spark, data_dir), monitors.match_payments, store)[
        monitors.PAIRS
    ]


def stream_overdue_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that were left open for more than six hours."""
    store = Store.fresh(spark, "alerts")
    return backfill(read_change_feed(spark, data_dir), monitors.watch_overdue, store)[
        monitors.ALERTS
    ]
