"""Merge an acquired chain's flat export into the operational tables, preserving existing ids."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64, zeroifnull

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.table import OperationalTable
from starloom.operators.constraints import FOREIGN, PRIMARY, get_constraints
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.operators.groups import join_groups
from starloom.operators.numbering import number_rows
from starloom.operators.totals import row_control_metrics, totals_by_table
from starloom.operators.verification import ConstraintError, count_violations
from starloom.plans.normalise.candidates import NATURAL_KEYS
from starloom.plans.normalise.job import draft_tables
from starloom.runtime.parallel import map_concurrently, run_concurrently
from starloom.runtime.scratch import new_scratch_path
from starloom.sources.store import Store, Version, quarantine_of

_TABLE_BY_ID_COLUMN = {
    t.primary_key[0]: t for t in OPERATIONAL_TABLES if len(t.primary_key) == 1
}


def id_map_table_name(table_name: str) -> str:
    """Return the name of the table mapping ``incoming_id`` to ``resulting_id`` per ``export``."""
    return f"{table_name}_id_map"


def merge_export(export: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Append the export's valid rows to the stored tables and return a per-table report.

    A row with an existing natural key (email for customers; name for staff, table types and
    services) maps to the lowest matching id and changes nothing. All other rows get new ids above
    the maximum referenced by any table, so no orphaned foreign key resolves to a new row. Rejected
    rows are quarantined. The merge is idempotent: the store records each export's fingerprint, so
    the same export is not added twice, regardless of row order.
    """
    spark, draft = store.spark, store.draft()
    incoming, max_ids = run_concurrently(
        spark,
        lambda: draft_tables(
            export, Store(spark, new_scratch_path(spark, "incoming")), run_time
        ),
        lambda: _get_max_ids(draft),
    )
    fingerprint = _fingerprint(incoming)
    merged_exports = draft.state.setdefault("absorbed", {})
    if fingerprint in merged_exports:
        return _build_merge_report(store.current(), incoming, {})

    def append_id_map(column: str) -> DataFrame:
        table = _TABLE_BY_ID_COLUMN[column]
        id_map = _build_id_map(
            incoming[table.name], draft[table.name], table, max_ids[column]
        )
        return draft.append(
            id_map_table_name(table.name), id_map.withColumn("export", lit(fingerprint))
        )

    id_maps = map_concurrently(spark, _TABLE_BY_ID_COLUMN, append_id_map)
    new_rows = {
        t.name: _remap_ids(incoming[t.name], t, id_maps) for t in OPERATIONAL_TABLES
    }
    new_rows |= {name: incoming[name] for name in map(quarantine_of, list(new_rows))}
    counts_before = {name: draft.row_count(name) for name in new_rows if name in draft}
    appended_rows = map_concurrently(
        spark, new_rows, lambda name: draft.append(name, new_rows[name])
    )

    key_constraints = get_constraints(OPERATIONAL_TABLES, PRIMARY, FOREIGN)
    if violations := count_violations(draft, key_constraints, children=appended_rows):
        raise ConstraintError(violations)
    merged_exports[fingerprint] = str(run_time)
    appended_counts = {
        name: draft.row_count(name) - count for name, count in counts_before.items()
    }
    return _build_merge_report(draft.publish(), incoming, appended_counts)


def _id_columns(table: OperationalTable) -> list[str]:
    return [column for column in table.columns if column in _TABLE_BY_ID_COLUMN]


def _get_max_ids(tables: Tables) -> dict[str, int]:
    ids = union_all(
        tables[table.name].select(*_id_columns(table)) for table in OPERATIONAL_TABLES
    )
    return (
        ids.agg(*(zeroifnull(F.max(name)).alias(name) for name in _TABLE_BY_ID_COLUMN))
        .first()
        .asDict()
    )


def _fingerprint(tables: Tables) -> str:
    """Return a fingerprint (row count and hash sum) that depends only on the loaded values."""

    def hash_rows(table: OperationalTable) -> DataFrame:
        row_json = to_json(struct(*table.primary_key, *table.values))
        return tables[table.name].select(
            xxhash64(row_json).cast("decimal(38,0)").alias("hash")
        )

    row_hashes = union_all(map(hash_rows, OPERATIONAL_TABLES))
    row_count, hash_sum = row_hashes.agg(F.count("*"), F.sum("hash")).first()
    return f"{row_count}:{hash_sum or 0}"


def _build_id_map(
    incoming: DataFrame, existing: DataFrame, table: OperationalTable, max_id: int
) -> DataFrame:
    (primary_key,) = table.primary_key
    new_rows = incoming.withColumnRenamed(primary_key, "incoming_id")
    matches = []
    if natural_key := NATURAL_KEYS.get(table):
        existing_ids = existing.groupBy(natural_key).agg(
            F.min(primary_key).alias("resulting_id")
        )
        matches = [
            new_rows.join(existing_ids, natural_key).selectExpr(
                "incoming_id", "resulting_id", "true AS matched"
            )
        ]
        new_rows = new_rows.join(existing_ids, natural_key, "left_anti")
    new_ids = number_rows(
        new_rows.select("incoming_id"), ["incoming_id"], "resulting_id", after=max_id
    )
    return union_all([new_ids.withColumn("matched", lit(False)), *matches])


def _remap_ids(df: DataFrame, table: OperationalTable, id_maps: Tables) -> DataFrame:
    """Return the unmatched rows with their primary and foreign keys remapped."""
    for column in _id_columns(table):
        is_primary_key = _TABLE_BY_ID_COLUMN[column] is table
        id_map = (
            id_maps[column].filter("NOT matched") if is_primary_key else id_maps[column]
        )
        id_map = id_map.select(col("incoming_id").alias(column), "resulting_id")
        df = join_groups(df, id_map, [column], "inner" if is_primary_key else "left")
        df = df.drop(column).withColumnRenamed("resulting_id", column)
    return df.select(*table.columns)


def _build_merge_report(
    version: Version, incoming: Version, appended_counts: dict[str, int]
) -> DataFrame:
    counts = [
        (table.name, incoming.row_count(table.name) - appended_count, appended_count)
        for table in OPERATIONAL_TABLES
        for appended_count in [appended_counts.get(table.name, 0)]
    ]
    schema = "table_name string, matched long, appended long"
    metrics = [literal_rows(version.store.spark, counts, schema)]
    metrics += [
        row_control_metrics(version[t.name], t, _id_columns(t))
        for t in OPERATIONAL_TABLES
    ]
    return totals_by_table(metrics, OPERATIONAL_TABLES).withColumnRenamed(
        "key_sum", "id_sum"
    )
