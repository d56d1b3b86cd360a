"""Ingest the pending deliveries in a data directory, first landing their lines as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.staging import EXPORT_ROWS
from starloom.plans.ingest.job import build_from_csv, import_deliveries
from starloom.plans.normalise.queries import LOAD_TIME
from starloom.plans.warehouse.mart import session_summary
from starloom.runtime.scratch import new_scratch_path, new_output_path
from starloom.sources.deliveries import write_lines_as_csv
from starloom.sources.inputs import read_export_lines
from starloom.sources.store import Store


def ingest_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries and return the typed staging table of accepted records."""
    staging = Store.fresh(spark, "staging")
    return import_deliveries(_write_landing_files(spark, data_dir), staging)[
        EXPORT_ROWS.name
    ]


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the deliveries and summarise each of its session facts."""
    output_path = new_output_path(spark, "layers")
    return session_summary(
        build_from_csv(
            spark, _write_landing_files(spark, data_dir), output_path, LOAD_TIME
        )
    )


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_path = new_scratch_path(spark, "deliveries")
    write_lines_as_csv(read_export_lines(spark, data_dir), landing_path)
    return landing_path
