"""Sync an existing warehouse by merging the operational tables into it.

Dimensions mirror their source, dates are never deleted, and facts are inserted and deleted but
never updated. Constraints are checked once, on the final state, so a parent can be deleted in the
same run as its children. Source tables must be complete: missing rows are treated as deletes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.table import MergePolicy, WarehouseTable
from starloom.model.warehouse import ENTITY_DIMENSIONS, FACT_SESSION, WAREHOUSE_TABLES
from starloom.operators.constraints import (
    FOREIGN,
    Constraint,
    count_children_per_parent,
    get_constraints,
    find_orphan_rows,
)
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.operators.merge import MergePlan, plan_merge
from starloom.operators.verification import ConstraintError, count_violations
from starloom.plans.tracking.job import changes_since
from starloom.plans.warehouse.load import (
    SOURCE,
    STAGES,
    run_in_stages,
    last_key_state_name,
    warehouse_totals,
)
from starloom.plans.warehouse.rows import ROW_BUILDERS
from starloom.plans.warehouse.scopes import get_merge_scope, count_new_violations
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Draft, Store, Version, get_version_id

Merges = dict[WarehouseTable, MergePlan]


@dataclass(frozen=True)
class SyncRun:
    """The result of a sync. ``after`` is readable even if it failed validation and was not published."""

    before: Version
    after: Version
    merges: Merges
    violations: dict[Constraint, int]

    @property
    def published(self) -> bool:
        return not self.violations

    def require_published(self) -> Version:
        """Return the new version, or raise ``ConstraintError`` if it failed validation."""
        if self.violations:
            raise ConstraintError(self.violations)
        return self.after

    def report(self) -> DataFrame:
        """Return the merge metrics, control totals and orphan row count for each table."""
        counts = [
            (
                table.name,
                merge.counts["inserted"],
                merge.matched(self.before.row_count(table.name)),
                merge.counts["deleted"],
                self._dangling(table),
            )
            for table, merge in self.merges.items()
        ]
        schema = "table_name string, inserted long, matched long, deleted long, dangling long"
        totals = warehouse_totals(
            self.after, literal_rows(self.after.store.spark, counts, schema)
        )
        return totals.select(
            "table_name",
            "inserted",
            "matched",
            "deleted",
            "key_sum",
            "money_sum",
            "dangling",
        ).withColumn("published", lit(self.published))

    def restricted_deletes(self) -> DataFrame:
        """Return the deleted rows that had children, flagging deletes that a child still blocks."""
        parents = (*ENTITY_DIMENSIONS, FACT_SESSION)
        deletes = union_all(self._children_of_deleted(parent) for parent in parents)
        return deletes.withColumn("blocked", col("children_after") > 0)

    def _dangling(self, table: WarehouseTable) -> int:
        violated_keys = [
            key for key in get_constraints([table], FOREIGN) if key in self.violations
        ]
        if len(violated_keys) > 1:
            return find_orphan_rows(self.after, violated_keys).count()
        return sum(self.violations[key] for key in violated_keys)

    def _children_of_deleted(self, parent: WarehouseTable) -> DataFrame:
        foreign_keys = get_constraints(WAREHOUSE_TABLES, FOREIGN)
        referencing_keys = [
            constraint
            for constraint in foreign_keys
            if constraint.target.table is parent
        ]
        counts_before = count_children_per_parent(self.before, referencing_keys).toDF(
            "key", "children_before"
        )
        counts_after = count_children_per_parent(self.after, referencing_keys).toDF(
            "key", "children_after"
        )
        deleted = self.merges[parent].changes.filter(col("action") == "deleted")
        return (
            deleted.withColumnRenamed(parent.surrogate_key, "key")
            .join(counts_before, "key")
            .join(counts_after, "key", "left")
            .select(
                lit(parent.name).alias("table_name"),
                col(parent.business_key[0]).alias("business_id"),
                "children_before",
                zeroifnull("children_after").alias("children_after"),
            )
        )


def sync(source: Tables, store: Store, restate: bool = False) -> SyncRun:
    """Merge all eight tables and, if constraints hold, publish them with their key high-water marks.

    The sync is idempotent. An immutable fact that references a deleted parent makes every sync fail
    validation; ``restate`` resolves this by updating facts to their current values while keeping
    their surrogate keys.
    """
    before, draft = _begin_sync(source, store)
    merges = merge_tables(source, draft, restate=restate)
    # The previous version was valid, so only constraints involving a changed table can be violated.
    changed_tables = {
        table for table, merge in merges.items() if merge.changes_anything
    }
    constraints = [
        c
        for c in get_constraints(WAREHOUSE_TABLES)
        if {c.table, c.target.table} & changed_tables
    ]
    return _finish_sync(before, draft, merges, count_violations(draft, constraints))


def sync_incremental(source: Tables, feed: DataFrame, store: Store) -> SyncRun:
    """Produce the same tables as ``sync``, comparing only the rows that ``feed`` may have affected.

    ``source`` holds the tables with the feed applied. The feed must include every change since the
    last published sync; older changes are safe to replay. Only the differences are written (as
    patches) and validated. Only the dates of changed rows count as matched.
    """
    before, draft = _begin_sync(source, store)
    is_known_table = col("table_name").isin(
        [table.feed_name for table in OPERATIONAL_TABLES]
    )
    feed = materialise(feed.filter(is_known_table), "table_name")
    merges: Merges = {}

    def merge_table(table: WarehouseTable) -> MergePlan:
        merge = _plan_merge(
            draft, table, *get_merge_scope(table, before, draft, source, feed, merges)
        )
        if merge.displaced or (merge.changes_anything and draft.is_patched(table.name)):
            draft.patch(table.name, merge.patch, table.business_key)
        elif merge.changes_anything:
            draft.append(table.name, merge.written, table.business_key)
        return merge

    for stage in STAGES:
        merges |= map_concurrently(store.spark, stage, merge_table)
    return _finish_sync(before, draft, merges, count_new_violations(draft, merges))


def catch_up(source: Version, store: Store) -> SyncRun:
    """Sync the changes tracked in ``source`` since the last synced source version.

    That version is recorded in the warehouse state, so no feed can be skipped. Falls back to a full
    ``sync`` if the change history since then is incomplete.
    """
    feed = changes_since(source, store.current().state.get(SOURCE))
    return (
        sync(source, store) if feed is None else sync_incremental(source, feed, store)
    )


def merge_tables(
    source: Tables,
    draft: Draft,
    tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES,
    restate: bool = False,
) -> Merges:
    """Merge ``tables`` within a draft: dimensions, then session facts, then their children."""

    def merge_table(table: WarehouseTable) -> MergePlan:
        source_rows = ROW_BUILDERS[table](source, draft)
        if restate and table.policy is MergePolicy.INSERT_DELETE:
            table = replace(table, policy=MergePolicy.MIRROR)
        target_count = (
            None if draft.is_patched(table.name) else draft.row_count(table.name)
        )
        merge = _plan_merge(draft, table, draft[table.name], source_rows, target_count)
        # The merge has just scanned the whole table, so compact its patches now.
        if merge.displaced or draft.is_patched(table.name):
            draft.replace(table.name, merge.apply(draft[table.name]))
        elif merge.changes_anything:
            draft.append(table.name, merge.written)
        return merge

    return run_in_stages(draft.store.spark, tables, merge_table)


def _begin_sync(source: Tables, store: Store) -> tuple[Version, Draft]:
    before = store.current()
    if not before.number:
        raise FileNotFoundError(
            f"there is no warehouse in {store.root}; load or create one first"
        )
    draft = store.draft()
    draft.state[SOURCE] = get_version_id(source)
    return before, draft


def _plan_merge(
    draft: Draft,
    table: WarehouseTable,
    target: DataFrame,
    source: DataFrame,
    target_count: int | None = None,
) -> MergePlan:
    """Compare ``source`` with ``target`` (the table or a subset) and assign new surrogate keys."""
    if not table.surrogate_key:
        return plan_merge(target, source, table, target_rows=target_count)
    merge = plan_merge(
        target, source, table, draft.state[last_key_state_name(table)], target_count
    )
    draft.state[last_key_state_name(table)] += merge.counts["inserted"]
    return merge


def _finish_sync(
    before: Version, draft: Draft, merges: Merges, violations: dict[Constraint, int]
) -> SyncRun:
    return SyncRun(before, draft if violations else draft.publish(), merges, violations)
