"""Data quality and profiling queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.times import timestamp_literal
from starloom.model.staging import EXPORT_ROWS, NATURAL_KEYS
from starloom.operators.dependencies import measure_dependencies
from starloom.operators.profiling import find_heavy_hitters, profile_columns
from starloom.plans.quality import export, operational
from starloom.plans.quality.normal_form import propose_normal_form
from starloom.sources.inputs import read_current_tables, read_export, read_snapshot
from starloom.sources.store import Store


def check_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-length strings and unparseable timestamps in the export."""
    return export.find_invalid_values(read_export(spark, data_dir))


def check_export_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys in the export that would violate a primary key constraint."""
    return export.find_key_conflicts(read_export(spark, data_dir))


def check_export_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing parent rows in the export that would cause foreign key violations."""
    return export.find_missing_parents(read_export(spark, data_dir))


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and lengths for each export column."""
    return profile_columns(read_export(spark, data_dir))


def measure_export_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the session id and each natural key determine every other export column."""
    candidates = {
        (key,): [column for column in EXPORT_ROWS.columns if column != key]
        for key in ("session_id", *NATURAL_KEYS)
    }
    return measure_dependencies(read_export(spark, data_dir), candidates).drop(
        "checked_rows"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural key values that account for roughly 1% or more of the export's rows."""
    return find_heavy_hitters(read_export(spark, data_dir), NATURAL_KEYS)


def discover_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a decomposition from the export's approximate dependencies and composite keys."""
    return propose_normal_form(
        read_export(spark, data_dir), Store.fresh(spark, "proposal")
    )


def check_operational_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the 17 operational key constraints after applying the change feed."""
    return operational.key_violation_report(spark, read_current_tables(spark, data_dir))


def check_unique_caseless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and type names that a case-insensitive database would reject as duplicates."""
    return operational.find_caseless_duplicates(read_snapshot(spark, data_dir))


def check_replica_foreign_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 23)
) -> DataFrame:
    """Find orphaned rows in a replica that has only the changes received before ``cutoff``."""
    replica = read_current_tables(
        spark, data_dir, col("received_at") < timestamp_literal(cutoff)
    )
    return operational.find_orphaned_rows(replica)


def audit_rank_id_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rank-based customer ids would shift if reassigned after the change feed."""
    before = read_snapshot(spark, data_dir)
    after = read_current_tables(spark, data_dir)
    return operational.rank_id_shift(before["customers"], after["customers"])


def audit_session_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that differ from the expected amount by more than 0.50."""
    return operational.find_billing_mismatches(read_snapshot(spark, data_dir))


def audit_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that overlap on the same playing table."""
    return operational.find_overlapping_sessions(
        read_snapshot(spark, data_dir)["sessions"]
    )
