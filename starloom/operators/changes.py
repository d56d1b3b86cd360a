"""Apply a change data capture (CDC) feed to table snapshots.

For each primary key, the change with the highest ``change_id`` is applied. It is selected by
aggregation, so arrival order and duplicates do not matter, and hot keys are partially aggregated
before the shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.columns import all_not_null, row_key
from starloom.model.table import OperationalTable
from starloom.operators.frames import LazyTables, Tables

DELETED = "_deleted"


def is_delete() -> Column:
    return col("op") == "D"


def is_insert() -> Column:
    return col("op") == "I"


def affects_table(table: OperationalTable) -> Column:
    """Return whether a feed row targets ``table`` and has no nulls in its primary key."""
    return (col("table_name") == table.feed_name) & all_not_null(*table.primary_key)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    columns: Iterable[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's highest ``sequence_col``, that row's ``columns`` and any ``extra_aggs``."""
    latest_aggs = [
        expr(f"max_by(`{column}`, `{sequence_col}`) AS `{column}`")
        for column in columns
    ]
    return df.groupBy(*key_cols).agg(
        F.max(sequence_col).alias(sequence_col), *latest_aggs, *extra_aggs
    )


def latest_changes(
    feed: DataFrame, table: OperationalTable, *extra_aggs: Column
) -> DataFrame:
    """Return the latest change per key, with its ID, timestamp, values and ``DELETED`` flag.

    Also supports a streaming feed in update mode.
    """
    changes = feed.filter(affects_table(table)).withColumn(DELETED, is_delete())
    columns = [*table.values, "changed_at", DELETED]
    return latest_per_key(changes, table.primary_key, "change_id", columns, *extra_aggs)


def apply_row_changes(
    df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Delete rows flagged ``DELETED`` and upsert the rest. Expects at most one change per key."""
    unchanged_df = df.join(changes.select(*key_cols), list(key_cols), "left_anti")
    return changes.filter(~col(DELETED)).select(*df.columns).unionByName(unchanged_df)


def get_current_rows(
    snapshot: DataFrame, feed: DataFrame, table: OperationalTable
) -> DataFrame:
    """Apply the feed to the snapshot, omitting the audit timestamp column."""
    return apply_row_changes(
        snapshot.drop(table.stamp), latest_changes(feed, table), table.primary_key
    )


def get_current_tables(
    snapshot: Tables, feed: DataFrame, tables: Iterable[OperationalTable]
) -> Tables:
    """Return a lazy mapping from each table name to its ``get_current_rows`` result."""

    def load_current_rows(table: OperationalTable) -> DataFrame:
        return get_current_rows(snapshot[table.name], feed, table)

    return LazyTables(
        {table.name: partial(load_current_rows, table) for table in tables}
    )


def get_audited_rows(
    snapshot: DataFrame, feed: DataFrame, table: OperationalTable
) -> DataFrame:
    """Apply the feed to the snapshot, setting audit timestamps by the table's tracking mode.

    In a tracked table, a written row takes the time of its change, even if no value differs or
    the statement supplied a timestamp. In an untracked table, the timestamp is updated only when
    a statement supplies it or an insert falls back on the default.
    """
    if table.tracked:
        latest_df = latest_changes(feed, table).withColumnRenamed(
            "changed_at", table.stamp
        )
        return apply_row_changes(snapshot, latest_df, table.primary_key)

    latest_timestamp = max_by(
        coalesce(table.stamp, "changed_at"), _audit_timestamp_change_id(table)
    )
    latest_df = latest_changes(feed, table, latest_timestamp.alias(table.stamp)).select(
        *table.primary_key, DELETED, struct(*table.values, table.stamp).alias("_new")
    )
    new_row = col("_new")
    values = [
        when(new_row.isNull(), col(c)).otherwise(new_row[c]).alias(c)
        for c in table.values
    ]
    audit_timestamp = coalesce(new_row[table.stamp], table.stamp).alias(table.stamp)
    return (
        snapshot.join(latest_df, list(table.primary_key), "full_outer")
        .filter(~col(DELETED).eqNullSafe(True))
        .select(*table.primary_key, *values, audit_timestamp)
    )


def changed_row_key(tables: Iterable[OperationalTable]) -> Column:
    """Return a feed row's table and key as a string, or null if it affects none of ``tables``."""
    keys = [
        when(affects_table(t), row_key(["table_name", *t.primary_key])) for t in tables
    ]
    return coalesce(*keys)


def compact_change_feed(
    feed: DataFrame, tables: Sequence[OperationalTable]
) -> DataFrame:
    """Keep only each row's latest change and the latest change that set its audit timestamp."""
    untracked_change_ids = [
        _audit_timestamp_change_id(table) for table in tables if not table.tracked
    ]
    audit_change_id = coalesce(*untracked_change_ids, lit(None).cast("long"))
    latest_aggs = [
        max_by(struct(*feed.columns), order)
        for order in (col("change_id"), audit_change_id)
    ]
    grouped = (
        feed.withColumn("_row", changed_row_key(tables))
        .dropna(subset="_row")
        .groupBy("_row")
    )
    compacted_df = grouped.agg(
        array_distinct(array_compact(array(*latest_aggs))).alias("_kept")
    )
    return compacted_df.select(inline("_kept"))


def _audit_timestamp_change_id(table: OperationalTable) -> Column:
    """Return ``change_id`` if the change sets an untracked table's audit timestamp, else null."""
    sets_timestamp = (
        affects_table(table) & ~is_delete() & (is_insert() | isnotnull(table.stamp))
    )
    return when(sets_timestamp, col("change_id"))
