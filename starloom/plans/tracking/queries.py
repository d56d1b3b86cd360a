"""Apply a data directory's change feed. Each run writes to a new store on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import operational
from starloom.model.table import OperationalTable
from starloom.operators.changes import get_audited_rows
from starloom.plans.tracking.extracts import extract_incremental
from starloom.plans.tracking.history import get_point_in_time_prices, build_row_history
from starloom.plans.tracking.job import (
    REJECTED_CHANGES_TABLE,
    apply_feed,
    apply_valid_changes,
    change_report,
    compact_feed,
)
from starloom.plans.tracking.totals import build_totals, refresh_totals
from starloom.sources.inputs import read_change_feed, read_snapshot, read_table
from starloom.sources.store import Store


def apply_tracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed, publish all eight tables and return a per-table change report."""
    snapshot = read_snapshot(spark, data_dir)
    feed = read_change_feed(spark, data_dir)
    after = apply_feed(snapshot, feed, Store.fresh(spark, "operational"))
    return change_report(snapshot, feed, after)


def enforce_change_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes that satisfy key and length constraints, and return the rejected ones."""
    snapshot = read_snapshot(spark, data_dir)
    feed = read_change_feed(spark, data_dir)
    after = apply_valid_changes(snapshot, feed, Store.fresh(spark, "operational"))
    return after[REJECTED_CHANGES_TABLE].select("change_id", "table_name", "reason")


def track_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to customers, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.CUSTOMERS)


def track_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to staff, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.STAFF)


def track_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to playing tables, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.TABLES)


def track_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to services, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.SERVICES)


def track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to sessions, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.SESSIONS)


def track_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to payments, setting the audit timestamp on inserts and updates."""
    return _apply_to_table(spark, data_dir, operational.PAYMENTS)


def apply_table_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to table types; a plain update leaves the audit timestamp unchanged."""
    return _apply_to_table(spark, data_dir, operational.TABLE_TYPES)


def apply_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to session-service links; only inserts get a default audit timestamp."""
    return _apply_to_table(spark, data_dir, operational.SESSION_SERVICES)


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one net change per changed row."""
    return compact_feed(
        read_change_feed(spark, data_dir), Store.fresh(spark, "compacted")
    )


def extract_modified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sessions before and after applying the feed, and return the second extract."""
    store = Store.fresh(spark, "pulls")
    table = operational.SESSIONS
    snapshot = read_table(spark, data_dir, table)
    extract_incremental(snapshot, table, store)
    extracted = extract_incremental(
        get_audited_rows(snapshot, read_change_feed(spark, data_dir), table),
        table,
        store,
    )
    return extracted.select("sessionid", "action", "amountbilled", "modifiedon")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2)."""
    table = operational.CUSTOMERS
    history = build_row_history(
        read_table(spark, data_dir, table), read_change_feed(spark, data_dir), table
    )
    return Store.fresh(spark, "history").save(customer_history=history)[
        "customer_history"
    ]


def price_links_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session-service link with the service cost as of session start."""
    return get_point_in_time_prices(
        read_snapshot(spark, data_dir), read_change_feed(spark, data_dir)
    )


def refresh_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot's sessions per customer, then refresh the totals from the feed."""
    store = Store.fresh(spark, "totals")
    sessions = read_table(spark, data_dir, operational.SESSIONS)
    build_totals(sessions, store)
    return refresh_totals(sessions, read_change_feed(spark, data_dir), store)


def _apply_to_table(
    spark: SparkSession, data_dir: str, table: OperationalTable
) -> DataFrame:
    snapshot = read_snapshot(spark, data_dir)
    feed = read_change_feed(spark, data_dir)
    return apply_feed(snapshot, feed, Store.fresh(spark, "operational"), [table])[
        table.name
    ]
