"""Restrict a sync to the rows that a change feed may have affected.

A row can differ from its source only if the feed changed it, or if one of its parents has just
been inserted or deleted. Source and target are filtered to those rows before comparison, using key
ranges that enable Parquet data skipping. Each subset is materialised first, so Spark broadcasts it
when it is small and no large table is shuffled.
"""

from collections import ChainMap, defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.model import operational, warehouse
from starloom.model.table import OperationalTable, WarehouseTable
from starloom.operators.changes import DELETED, affects_table, latest_changes
from starloom.operators.constraints import FOREIGN, Constraint, get_constraints
from starloom.operators.frames import Tables
from starloom.operators.merge import MergePlan
from starloom.operators.pruning import (
    KeySet,
    Ranges,
    filter_by_key_sets,
    materialise_with_ranges,
    within,
)
from starloom.operators.verification import count_violations
from starloom.plans.warehouse.rows import (
    SOURCE_TABLES,
    ROW_BUILDERS,
    with_surrogate_keys,
)
from starloom.runtime.parallel import map_concurrently
from starloom.sources.store import Version

Merges = Mapping[WarehouseTable, MergePlan]

_TARGET_BY_SOURCE = {
    source_table: table for table, source_table in SOURCE_TABLES.items()
}


def get_merge_scope(
    table: WarehouseTable,
    before: Tables,
    after: Tables,
    source: Tables,
    feed: DataFrame,
    merges: Merges,
) -> tuple[DataFrame, DataFrame]:
    """Return the existing and expected rows for the part of a table that may have changed.

    ``before`` is the pre-sync state, ``after`` holds the merged parents, and ``merges`` their plans.
    """
    if table is warehouse.DIM_DATE:
        date_sources = (operational.SESSIONS, operational.PAYMENTS)
        upserts = {
            t.name: latest_changes(feed, t).filter(f"NOT {DELETED}")
            for t in date_sources
        }
        return before[table.name], ROW_BUILDERS[table](upserts, after)

    source_table = SOURCE_TABLES[table]
    scope = KeySet.of(
        feed.filter(affects_table(source_table)).select(*source_table.primary_key)
    )
    changed_parents = _changed_parent_keys(source_table, feed, merges)
    affected_rows = filter_by_key_sets(
        source[source_table.name], [scope, *changed_parents]
    )
    rows, key_ranges = materialise_with_ranges(
        affected_rows, list(source_table.foreign_keys)
    )
    if any(key_set.ranges for key_set in changed_parents):
        scope = KeySet.of(scope.keys.union(rows.select(*source_table.primary_key)))
    if table is warehouse.FACT_SESSION_SERVICE:
        bridge_parents = {
            "sessionid": warehouse.FACT_SESSION,
            "serviceid": warehouse.DIM_SERVICE,
        }
        parents_before = _prune_parents(
            before, source_table, {"sessionid": scope.ranges}
        )
        scope = KeySet.of(
            with_surrogate_keys(scope.keys, parents_before, **bridge_parents)
        )
    pruned_source = ChainMap({source_table.name: rows}, source)
    expected_rows = ROW_BUILDERS[table](
        pruned_source, _prune_parents(after, source_table, key_ranges)
    )
    return scope.renamed(*table.business_key).narrow(before[table.name]), expected_rows


def count_new_violations(after: Version, merges: Merges) -> dict[Constraint, int]:
    """Count constraint violations introduced by the merges, assuming there were none before.

    A merge rejects duplicate keys and never reuses a key, so only foreign keys can be violated: by
    a row that was written, or by one whose parent was deleted. No other rows are checked.
    """

    def get_rows_to_check(table: WarehouseTable) -> tuple[DataFrame, dict[str, Ranges]]:
        deleted_parent_keys = [
            KeySet.of(
                merges[parent]
                .patch.filter(DELETED)
                .select(*parent.primary_key)
                .toDF(column)
            )
            for column, parent in table.foreign_keys.items()
            if merges[parent].counts["deleted"]
        ]
        rows = merges[table].written.unionByName(
            filter_by_key_sets(after[table.name], deleted_parent_keys)
        )
        return materialise_with_ranges(
            rows.select(*table.foreign_keys), list(table.foreign_keys)
        )

    candidates = map_concurrently(
        after.store.spark, [t for t in merges if t.foreign_keys], get_rows_to_check
    )
    foreign_keys = get_constraints(candidates, FOREIGN)
    parent_ranges = defaultdict(list)
    for key in foreign_keys:
        parent_ranges[key.target] += candidates[key.table][1][key.columns[0]]
    parents = {
        key.table.name: after[key.table.name].filter(within(*key.columns, ranges))
        for key, ranges in parent_ranges.items()
    }
    return count_violations(
        parents, foreign_keys, {t.name: rows for t, (rows, _) in candidates.items()}
    )


def _changed_parent_keys(
    source_table: OperationalTable, feed: DataFrame, merges: Merges
) -> list[KeySet]:
    """Return the inserted or deleted parent keys per foreign key, skipping merges that have none."""
    changed_keys = []
    for column, parent in source_table.foreign_keys.items():
        merge = merges.get(_TARGET_BY_SOURCE.get(parent))
        if merge is None:
            # Table types are denormalised, so any change to a type affects all its playing tables.
            changed_keys.append(feed.filter(affects_table(parent)).select(column))
        elif merge.counts["inserted"] or merge.counts["deleted"]:
            rows = merge.changes.filter("action IN ('inserted', 'deleted')")
            changed_keys.append(rows.select(*merge.table.business_key).toDF(column))
    return list(map_concurrently(feed.sparkSession, changed_keys, KeySet.of).values())


def _prune_parents(
    tables: Tables, child: OperationalTable, key_ranges: dict[str, Ranges]
) -> Tables:
    """Return the warehouse tables with the parents of ``child`` filtered by business key range."""
    parent_ranges = {
        _TARGET_BY_SOURCE.get(child.foreign_keys[c]): ranges
        for c, ranges in key_ranges.items()
    }
    pruned_parents = {
        parent.name: tables[parent.name].filter(within(*parent.business_key, ranges))
        for parent, ranges in parent_ranges.items()
        if parent
    }
    return ChainMap(pruned_parents, tables)
