"""Merge a source into a target, for tables that cannot be updated in place.

A merge has two steps. ``plan_merge`` compares the two sides once and keeps only the rows that
differ, and ``MergePlan.apply`` applies those changes to the target. Only inserted rows are sorted
and assigned surrogate keys, and a merge with no changes has nothing to write.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.columns import all_matching_names, all_not_null
from starloom.model.table import MergePolicy, WarehouseTable
from starloom.operators.changes import DELETED
from starloom.operators.constraints import PRIMARY, Constraint
from starloom.operators.numbering import number_rows
from starloom.operators.verification import ConstraintError
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise_with_metrics

MAX_BROADCAST_KEYS = 1_000_000

_ACTIONS = ("inserted", "updated", "deleted", "matched")

# Action label, per policy, for target rows that the merge does not modify.
_NO_OP_LABELS = {
    MergePolicy.MIRROR: "unchanged",
    MergePolicy.UPSERT: "retained",
    MergePolicy.INSERT_DELETE: "kept",
}


@dataclass(frozen=True)
class MergePlan:
    """The row-level changes that a merge makes to one table.

    ``changes`` has the table's columns and an ``action``: inserted, updated or deleted. An upsert
    also includes identical rows as matched, to distinguish them from retained target-only rows.
    ``counts`` holds the row count per action.
    """

    table: WarehouseTable
    changes: DataFrame
    counts: dict[str, int]

    @property
    def patch(self) -> DataFrame:
        """The changes in the format expected by ``apply_row_changes``."""
        changed_df = self.changes.filter(col("action") != "matched")
        return changed_df.select(
            *self.table.columns, (col("action") == "deleted").alias(DELETED)
        )

    @property
    def written(self) -> DataFrame:
        """The rows that the merge inserts or updates."""
        upserts_df = self.changes.filter(col("action").isin("inserted", "updated"))
        return upserts_df.select(*self.table.columns)

    @property
    def displaced(self) -> int:
        """The number of target rows that are updated or deleted."""
        return self.counts["updated"] + self.counts["deleted"]

    @property
    def changes_anything(self) -> bool:
        return bool(self.displaced or self.counts["inserted"])

    def apply(self, target: DataFrame) -> DataFrame:
        """Return the merged table, avoiding a target shuffle if updates and deletes are few."""
        key = list(self.table.business_key)
        stale_keys_df = self.changes.filter(
            col("action").isin("updated", "deleted")
        ).select(*key)
        if self.displaced <= MAX_BROADCAST_KEYS:
            stale_keys_df = broadcast(stale_keys_df)
        return self.written.unionByName(target.join(stale_keys_df, key, "left_anti"))

    def matched(self, target_rows: int) -> int:
        """Return the number of target rows that match a source key, changed or not."""
        if self.table.policy is MergePolicy.UPSERT:
            return self.counts["matched"] + self.counts["updated"]
        return target_rows - self.counts["deleted"]

    def with_actions(self, merged_df: DataFrame) -> DataFrame:
        """Add each row's merge ``action`` to the merged table."""
        key = list(self.table.business_key)
        action = coalesce("action", lit(_NO_OP_LABELS[self.table.policy]))
        labelled_df = merged_df.join(self.changes.select(*key, "action"), key, "left")
        return labelled_df.select(*self.table.columns, action.alias("action"))


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    table: WarehouseTable,
    last_key: int = 0,
    target_rows: int | None = None,
) -> MergePlan:
    """Compute the changes needed to merge ``source`` into ``target`` under the table's policy.

    A null or duplicate business key in the source raises ``ConstraintError``, as the merge
    would be ambiguous. Matched rows keep their surrogate key. Inserted rows are numbered after
    ``last_key`` in ascending business key order; pass the last key ever issued, not the highest one
    still in use, or a deleted row's key would be reused.

    Pass ``target_rows`` if the target's exact row count is known. This avoids grouping the source:
    a duplicate key either matches a target row twice or is inserted twice.
    """
    key = table.business_key
    surrogate_key = table.surrogate_key
    how = "right_outer" if table.policy is MergePolicy.UPSERT else "full_outer"
    if table.policy is MergePolicy.INSERT_DELETE:
        target = target.drop(*table.values)
    surrogate_cols = [f"target.{surrogate_key}"] if surrogate_key else []
    value_cols = [f"source.{column}" for column in table.values]
    validate_by_count = target_rows is not None and how == "full_outer"
    counted_df = (
        source.withColumn("_copies", lit(1))
        if validate_by_count
        else _count_rows_per_key(source, table)
    )
    rows_per_key = col("source._copies")
    invalid_rows_col = when(
        (rows_per_key > 1) | ~all_not_null(*key), rows_per_key
    ).alias("_bad_rows")
    in_target = isnotnull("target").alias("_held")
    joined_df = join_target_and_source(target, counted_df, key, how).select(
        *surrogate_cols,
        *key,
        *value_cols,
        _merge_action(table).alias("action"),
        invalid_rows_col,
        in_target,
    )
    join_metrics = Observation()
    if validate_by_count:
        joined_df = joined_df.observe(join_metrics, count_if("_held").alias("held"))
    changes_df, counts = materialise_with_metrics(
        joined_df.filter("action IS NOT NULL OR _bad_rows IS NOT NULL").drop("_held"),
        bad_rows=F.sum("_bad_rows"),
        **{action: expr(f"count_if(action = '{action}')") for action in _ACTIONS},
    )
    invalid_count, changes_df = counts.pop("bad_rows"), changes_df.drop("_bad_rows")
    inserts_df = changes_df.filter("action = 'inserted'")

    def assign_surrogate_keys() -> DataFrame:
        if invalid_count or not (surrogate_key and counts["inserted"]):
            return changes_df
        numbered_df = number_rows(
            inserts_df.drop(surrogate_key), key, surrogate_key, after=last_key
        )
        return changes_df.filter("action <> 'inserted'").unionByName(numbered_df)

    def has_duplicate_insert_keys() -> bool:
        insert_count = counts["inserted"]
        return (
            validate_by_count
            and insert_count > 1
            and inserts_df.select(*key).distinct().count() < insert_count
        )

    planned_df, has_duplicates = run_concurrently(
        source.sparkSession, assign_surrogate_keys, has_duplicate_insert_keys
    )
    if validate_by_count and (
        invalid_count or has_duplicates or join_metrics.get["held"] != target_rows
    ):
        invalid_keys_df = _count_rows_per_key(source, table).filter(
            (col("_copies") > 1) | ~all_not_null(*key)
        )
        (invalid_count,) = invalid_keys_df.agg(F.sum("_copies")).first()
    if invalid_count:
        raise ConstraintError({Constraint(table, PRIMARY, key): invalid_count})
    return MergePlan(table, planned_df, counts)


def join_target_and_source(
    target: DataFrame, source: DataFrame, key: Sequence[str], how: str = "full_outer"
) -> DataFrame:
    """Join on ``key``, returning each side as a ``target`` or ``source`` struct, null if absent."""
    target_structs_df = target.select(*key, struct("*").alias("target"))
    source_structs_df = source.select(*key, struct("*").alias("source"))
    return target_structs_df.join(source_structs_df, list(key), how)


def diff_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Label each key matched, source_only or target_only, and list the ``changed_columns``."""
    label = (
        when(isnull("target"), "source_only")
        .when(isnull("source"), "target_only")
        .otherwise("matched")
    )
    change_flags = {
        column: (label == "matched") & _any_column_differs([column])
        for column in value_cols
    }
    return join_target_and_source(target, source, key).select(
        *key,
        label.alias("label"),
        all_matching_names(change_flags).alias("changed_columns"),
    )


def _count_rows_per_key(source: DataFrame, table: WarehouseTable) -> DataFrame:
    """Group by business key, counting rows as ``_copies``. A join on the key reuses the shuffle."""
    first_values = [first(name).alias(name) for name in table.values]
    return source.groupBy(*table.business_key).agg(
        count("*").alias("_copies"), *first_values
    )


def _merge_action(table: WarehouseTable) -> Column:
    """Return the action for a joined row under the table's merge policy, or null for a no-op."""
    action = when(isnull("target"), "inserted").when(isnull("source"), "deleted")
    if table.policy is not MergePolicy.INSERT_DELETE:
        action = action.when(_any_column_differs(table.values), "updated")
    return action.otherwise("matched") if table.policy is MergePolicy.UPSERT else action


def _any_column_differs(columns: Sequence[str]) -> Column:
    equality_checks = [f"target.`{column}` <=> source.`{column}`" for column in columns]
    return expr(f"NOT ({' AND '.join(equality_checks) or 'true'})")
