"""Normalise the export in a data directory. Each run writes to a new store on shared storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.model import operational
from starloom.model.table import OperationalTable
from starloom.plans.normalise import job
from starloom.plans.normalise.absorb import merge_export
from starloom.plans.normalise.customers import (
    append_customers,
    deduplicate_customers_caseless,
)
from starloom.sources.inputs import read_export, read_snapshot, read_table
from starloom.sources.store import Store

# Fixed run times keep the audit timestamps reproducible.
LOAD_TIME = datetime(2025, 3, 1)
APPEND_TIME = datetime(2025, 3, 2)


def normalise_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables, quarantining invalid rows, and report each table's totals."""
    store = Store.fresh(spark, "normalised")
    return job.load_report(
        job.normalise(read_export(spark, data_dir), store, LOAD_TIME)
    )


def normalise_export_caseless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables, ignoring case and trailing spaces in string comparisons."""
    export = read_export(spark, data_dir)
    store = Store.fresh(spark, "normalised")
    return job.load_report(job.normalise(export, store, LOAD_TIME, caseless=True))


def summarise_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables and report rejected row counts and amounts by table and reason."""
    store = Store.fresh(spark, "normalised")
    return job.reject_report(
        job.normalise(read_export(spark, data_dir), store, LOAD_TIME)
    )


def normalise_export_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and report the violation count for each key constraint."""
    store = Store.fresh(spark, "normalised")
    violations_store = Store.fresh(spark, "findings")
    return job.normalise_strictly(
        read_export(spark, data_dir), store, violations_store, LOAD_TIME
    )


def normalise_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers with ids ordered by email, rejecting conflicts and over-length values."""
    return _normalise_table(spark, data_dir, operational.CUSTOMERS)


def normalise_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staff with ids ordered by name, rejecting members with multiple roles."""
    return _normalise_table(spark, data_dir, operational.STAFF)


def normalise_table_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table types with ids ordered by name, rejecting over-length names."""
    return _normalise_table(spark, data_dir, operational.TABLE_TYPES)


def normalise_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load playing tables with their type id, rejecting those with multiple types or rates."""
    return _normalise_table(spark, data_dir, operational.TABLES)


def normalise_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load services with ids ordered by name, rejecting those with multiple costs."""
    return _normalise_table(spark, data_dir, operational.SERVICES)


def normalise_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions with foreign keys and parsed timestamps; parent rejections cascade to them."""
    return _normalise_table(spark, data_dir, operational.SESSIONS)


def normalise_session_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load session-service links, rejecting those whose session or service was not loaded."""
    return _normalise_table(spark, data_dir, operational.SESSION_SERVICES)


def normalise_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated payments with ids ordered by session, date, amount and status."""
    return _normalise_table(spark, data_dir, operational.PAYMENTS)


def normalise_customers_caseless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export's customers, ignoring case and trailing spaces."""
    return deduplicate_customers_caseless(read_export(spark, data_dir))


def append_export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's new customers to a copy of the operational customers table."""
    store = Store.fresh(spark, "customers")
    store.save(customers=read_table(spark, data_dir, operational.CUSTOMERS))
    return append_customers(read_export(spark, data_dir), store, APPEND_TIME)


def absorb_acquired_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full export into a copy of the operational tables and report per-table totals."""
    store = Store.fresh(spark, "operational")
    store.save(**read_snapshot(spark, data_dir))
    return merge_export(read_export(spark, data_dir), store, APPEND_TIME)


def _normalise_table(
    spark: SparkSession, data_dir: str, table: OperationalTable
) -> DataFrame:
    store = Store.fresh(spark, "normalised")
    version = job.draft_tables(
        read_export(spark, data_dir), store, LOAD_TIME, [table]
    ).publish()
    return job.read_candidate_rows(version, table)
