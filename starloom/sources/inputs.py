"""Read the input tables of a data folder with their declared schemas, without schema inference.

A data folder holds each table as ``<name>.parquet``, which may be one file or a folder of files.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.model.operational import CHANGE_FEED, OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_LINES, EXPORT_ROWS
from starloom.model.table import OperationalTable, Table
from starloom.operators.changes import get_current_tables
from starloom.operators.frames import LazyTables, Tables


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    name = table.feed_name if isinstance(table, OperationalTable) else table.name
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{name}.parquet")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat staging table."""
    return read_table(spark, data_dir, EXPORT_ROWS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV deliveries that have not been imported yet."""
    return read_table(spark, data_dir, EXPORT_LINES)


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changes made to the operational tables since their snapshot."""
    return read_table(spark, data_dir, CHANGE_FEED)


def read_snapshot(spark: SparkSession, data_dir: str) -> Tables:
    """Return the snapshot of the eight operational tables, keyed by name."""
    return LazyTables(
        {
            table.name: partial(read_table, spark, data_dir, table)
            for table in OPERATIONAL_TABLES
        }
    )


def read_current_tables(
    spark: SparkSession, data_dir: str, change_filter: Column | None = None
) -> Tables:
    """Read the operational tables and apply their changes, optionally limited by ``change_filter``."""
    feed = read_change_feed(spark, data_dir)
    if change_filter is not None:
        feed = feed.filter(change_filter)
    return get_current_tables(read_snapshot(spark, data_dir), feed, OPERATIONAL_TABLES)
