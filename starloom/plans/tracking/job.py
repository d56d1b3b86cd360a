"""Apply and compact the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, max_by, min_by, when

from starloom.functions.columns import row_key, bitmap_position_sql
from starloom.model.operational import CHANGE_FEED, OPERATIONAL_TABLES
from starloom.model.table import OperationalTable
from starloom.operators.changes import (
    DELETED,
    changed_row_key,
    affects_table,
    compact_change_feed,
    is_delete,
    is_insert,
    latest_changes,
    get_audited_rows,
)
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.plans.tracking.enforcement import find_rejected_changes
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Draft, Store, Version, get_version_id, quarantine_of

APPLIED_CHANGES_TABLE = "applied_changes"
REJECTED_CHANGES_TABLE = quarantine_of(CHANGE_FEED.name)

_MIN_CHANGE_ID = -(2**63)


def apply_feed(
    snapshot: Tables,
    feed: DataFrame,
    store: Store,
    tables: Sequence[OperationalTable] = OPERATIONAL_TABLES,
) -> Version:
    """Idempotently apply the feed to ``tables``, set audit timestamps and publish the result.

    Each row's latest change, including deletes, is also published in ``APPLIED_CHANGES_TABLE``. The
    result can therefore be the snapshot for a later feed without late-arriving changes overwriting
    newer ones or restoring deleted rows: applying a feed in batches or at once is equivalent.
    """
    return _apply_and_publish(snapshot, feed, store.draft(), tables)


def apply_valid_changes(snapshot: Tables, feed: DataFrame, store: Store) -> Version:
    """Like ``apply_feed``, but quarantine changes that violate a key or length constraint.

    Rejected changes go to ``REJECTED_CHANGES_TABLE``. A later feed is validated against the updated
    tables. Changes rejected, applied or superseded in an earlier run are not revalidated.
    """
    draft = store.draft()
    feed = _filter_unapplied_changes(snapshot, feed)
    rejected = find_rejected_changes(snapshot, feed)
    quarantine = (
        [snapshot[REJECTED_CHANGES_TABLE]] if REJECTED_CHANGES_TABLE in snapshot else []
    )
    draft.replace(
        REJECTED_CHANGES_TABLE,
        union_all([feed.join(rejected, "change_id").distinct(), *quarantine]),
    )
    accepted = materialise(feed.join(rejected, "change_id", "left_anti"))
    return _apply_and_publish(snapshot, accepted, draft, OPERATIONAL_TABLES)


def changes_since(tables: Version, base_version_id: list | None) -> DataFrame | None:
    """Return the changes applied between version ``base_version_id`` and ``tables``.

    Return None if the change history is incomplete because another writer has modified the store.
    """
    root, base_version = base_version_id or (None, 0)
    first, last = tables.state.get("tracked", (0, 0))
    if root != tables.store.root or not first <= base_version <= last == tables.number:
        return None
    return tables[APPLIED_CHANGES_TABLE].filter(col("applied_in") > base_version)


def _apply_and_publish(
    snapshot: Tables, feed: DataFrame, draft: Draft, tables: Sequence[OperationalTable]
) -> Version:
    changes = feed.filter(col("table_name").isin([table.feed_name for table in tables]))
    changes = changes.withColumn("applied_in", lit(draft.number))
    if APPLIED_CHANGES_TABLE in snapshot:
        changes = changes.unionByName(snapshot[APPLIED_CHANGES_TABLE])
    deleted_timestamps = [
        _deleted_row_timestamps(snapshot[t.name], feed, t)
        for t in tables
        if not t.tracked
    ]
    outputs = {
        table.name: get_audited_rows(snapshot[table.name], changes, table)
        for table in tables
    }
    outputs[APPLIED_CHANGES_TABLE] = compact_change_feed(
        union_all([changes, *deleted_timestamps]), OPERATIONAL_TABLES
    )
    draft.replace_all(outputs)

    # Record the range of consecutive versions that differ only by applied feeds.
    previous = draft.number - 1
    first, last = draft.state.get("tracked", (previous, previous))
    in_place = get_version_id(snapshot) == [draft.store.root, previous]
    range_start = (
        (first if last == previous else previous) if in_place else draft.number
    )
    draft.state["tracked"] = [range_start, draft.number]
    return draft.publish()


def _deleted_row_timestamps(
    df: DataFrame, feed: DataFrame, table: OperationalTable
) -> DataFrame:
    """Preserve deleted rows' timestamps as changes, as a plain update restoring a row sets none."""
    deleted_keys = (
        feed.filter(affects_table(table) & is_delete())
        .select(*table.primary_key)
        .distinct()
    )
    change_metadata = {
        "change_id": _MIN_CHANGE_ID,
        "table_name": table.feed_name,
        "op": "U",
    }
    deleted_rows = df.join(deleted_keys, list(table.primary_key), "left_semi")
    return deleted_rows.withColumns(
        {name: lit(value) for name, value in change_metadata.items()}
    )


def _filter_unapplied_changes(snapshot: Tables, feed: DataFrame) -> DataFrame:
    if REJECTED_CHANGES_TABLE in snapshot:
        feed = feed.join(
            snapshot[REJECTED_CHANGES_TABLE].select("change_id"),
            "change_id",
            "left_anti",
        )
    if APPLIED_CHANGES_TABLE in snapshot:
        key = changed_row_key(OPERATIONAL_TABLES)
        applied = (
            snapshot[APPLIED_CHANGES_TABLE]
            .select(key, "change_id")
            .toDF("_row", "_applied_id")
        )
        is_stale = (key == col("_row")) & (col("change_id") <= col("_applied_id"))
        feed = feed.join(applied, is_stale, "left_anti")
    return feed


def change_report(before: Tables, feed: DataFrame, after: Tables) -> DataFrame:
    """Report each table's inserted, deleted, touched and untouched key counts and latest timestamp.

    The three sets of keys are compared as bitmaps, in one shuffle for all tables.
    """

    def encode_keys(table: OperationalTable) -> DataFrame:
        first_key, *other_keys = table.primary_key
        word, bit = bitmap_position_sql(first_key)
        group_exprs = [f"'{table.feed_name}' AS table_name", f"{word} AS word"]
        group_exprs += [f"{column} AS rest" for column in other_keys]
        return union_all(
            [
                before[table.name].selectExpr(*group_exprs, f"{bit} AS old"),
                after[table.name].selectExpr(
                    *group_exprs, f"{bit} AS new", f"{table.stamp} AS stamp"
                ),
                feed.filter(affects_table(table)).selectExpr(
                    *group_exprs, f"{bit} AS changed"
                ),
            ]
        )

    names = [(table.feed_name,) for table in OPERATIONAL_TABLES]
    table_names_df = literal_rows(feed.sparkSession, names, "table_name string")
    bitmaps = [
        expr(f"coalesce(bit_or({keys}), 0) AS {keys}")
        for keys in ("old", "new", "changed")
    ]
    masks = {
        "inserted": "new & ~old",
        "deleted": "old & ~new",
        "touched": "old & new & changed",
        "untouched": "old & new & ~changed",
    }
    counts = [expr(f"sum(bit_count({mask})) AS {name}") for name, mask in masks.items()]
    return (
        union_all([table_names_df, *map(encode_keys, OPERATIONAL_TABLES)])
        .groupBy("table_name", "word", "rest")
        .agg(*bitmaps, F.max("stamp").alias("stamp"))
        .groupBy("table_name")
        .agg(*counts, F.max("stamp").alias("latest_stamp"))
    )


def compact_feed(feed: DataFrame, store: Store) -> DataFrame:
    """Store the latest change per row for each table, and return each row's net change."""
    draft = store.blank_draft()

    def write_table(table: OperationalTable) -> DataFrame:
        draft.replace(table.feed_name, _net_changes(feed, table))
        return draft[table.feed_name].select(
            lit(table.feed_name).alias("table_name"),
            row_key(table.primary_key).alias("row_key"),
            "changes",
            "first_change_id",
            col("change_id").alias("last_change_id"),
            "net_op",
        )

    changes_by_table = map_concurrently(store.spark, OPERATIONAL_TABLES, write_table)
    draft.publish()
    return union_all(changes_by_table.values())


def _net_changes(feed: DataFrame, table: OperationalTable) -> DataFrame:
    is_created = col("created")
    is_deleted = col(DELETED)
    net_op = (
        when(is_created & is_deleted, "none")
        .when(is_created, "insert")
        .when(is_deleted, "delete")
        .otherwise("update")
    )
    latest = latest_changes(
        feed,
        table,
        max_by(table.stamp, "change_id").alias(table.stamp),
        count_distinct("change_id").alias("changes"),
        F.min("change_id").alias("first_change_id"),
        min_by(is_insert(), "change_id").alias("created"),
    )
    return latest.withColumn("net_op", net_op).drop("created", DELETED)
