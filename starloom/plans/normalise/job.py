"""Normalise an export into a store, quarantining invalid rows or rejecting the whole load.

Ids are ranks, so they are not stable across exports. Follow a new normalisation with a full
warehouse load, never with a sync; to add customers without changing ids, use ``append_customers``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, lit

from starloom.functions.money import total
from starloom.functions.times import timestamp_literal
from starloom.model.operational import (
    MAX_LENGTHS,
    OPERATIONAL_TABLES,
    PAYMENTS,
    SESSIONS,
)
from starloom.model.table import ID, OperationalTable, with_ancestors
from starloom.operators.constraints import (
    Constraint,
    build_constraint_report,
    get_constraints,
    find_violating_rows,
)
from starloom.operators.frames import Tables, union_all
from starloom.operators.spellings import canonicalise_spellings
from starloom.operators.totals import row_control_metrics, totals_by_table
from starloom.operators.verification import count_violations, validate_key_constraints
from starloom.plans.normalise.candidates import (
    BUILDERS,
    assign_entity_ids,
    assign_ids,
    with_normalised_column_names,
)
from starloom.runtime.parallel import map_concurrently, run_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Draft, Store, Version, quarantine_of


def normalise(
    export: DataFrame, store: Store, run_time: datetime, caseless: bool = False
) -> Version:
    """Overwrite the eight tables with the export's valid rows and quarantine the rest.

    Strings compare and sort by code point, ignoring case and trailing spaces if ``caseless``.
    """
    draft = draft_tables(export, store, run_time, caseless=caseless)
    validate_key_constraints(draft, OPERATIONAL_TABLES)
    return draft.publish()


def normalise_strictly(
    export: DataFrame, store: Store, violations_store: Store, run_time: datetime
) -> DataFrame:
    """Overwrite the eight tables only if every row is valid, and return a constraint report.

    Rows that violate a constraint are always published to ``violations_store``.
    """
    draft = draft_tables(export, store, run_time)
    candidates = {
        table.name: read_candidate_rows(draft, table) for table in OPERATIONAL_TABLES
    }
    constraints = get_constraints(OPERATIONAL_TABLES)
    violations = count_violations(candidates, constraints)
    _publish_violations(violations_store, candidates, list(violations))

    all_valid = not any(
        draft.row_count(quarantine_of(table.name)) for table in OPERATIONAL_TABLES
    )
    if all_valid:
        draft.publish()
    report = build_constraint_report(store.spark, constraints, violations)
    return report.withColumn("published", lit(all_valid))


def draft_tables(
    export: DataFrame,
    store: Store,
    run_time: datetime,
    tables: Sequence[OperationalTable] = OPERATIONAL_TABLES,
    caseless: bool = False,
) -> Draft:
    """Write ``tables`` and their quarantine tables to an empty draft, timestamped ``run_time``.

    Links and payments are validated against loaded sessions, so requesting either writes those too.
    """
    spark, draft, export = (
        store.spark,
        store.blank_draft(),
        with_normalised_column_names(export),
    )
    if caseless:
        export = materialise(canonicalise_spellings(export, list(MAX_LENGTHS)))
    ids: dict[str, DataFrame] = {}

    def assign_table_ids(table: OperationalTable) -> None:
        ids[table.name] = assign_ids(export, table, caseless)

    def write_table(table: OperationalTable) -> None:
        rows = BUILDERS[table](export, ids, draft).withColumn(
            table.stamp, timestamp_literal(run_time)
        )
        draft.append_screened(
            table.name, rows, table.columns, [*table.columns, "reason"]
        )

    child_tables = {
        table for table in tables if SESSIONS in table.foreign_keys.values()
    }
    parent_tables = {SESSIONS if table in child_tables else table for table in tables}

    def write_parent_tables() -> None:
        ids.update(assign_entity_ids(export, with_ancestors(*tables), caseless))
        map_concurrently(spark, parent_tables, write_table)

    run_concurrently(
        spark,
        write_parent_tables,
        lambda: map_concurrently(spark, child_tables & {PAYMENTS}, assign_table_ids),
    )
    map_concurrently(spark, child_tables, write_table)
    return draft


def read_candidate_rows(version: Version, table: OperationalTable) -> DataFrame:
    """Return the union of a table's loaded and quarantined rows, with a ``rejected`` flag."""
    rows = union_all([version[table.name], version[quarantine_of(table.name)]])
    return rows.select(
        *table.primary_key, *table.values, isnotnull("reason").alias("rejected")
    )


def load_report(version: Version) -> DataFrame:
    """Return loaded and rejected row counts per table, with control totals for the loaded rows."""
    metrics = []
    for table in OPERATIONAL_TABLES:
        id_columns = [
            name for name, data_type in table.fields.items() if data_type == ID
        ]
        rejected = version[quarantine_of(table.name)]
        metrics += [
            row_control_metrics(version[table.name], table, id_columns),
            rejected.selectExpr(f"'{table.name}' AS table_name", "1L AS rejected_rows"),
        ]
    return totals_by_table(metrics, OPERATIONAL_TABLES).selectExpr(
        "table_name",
        "row_count AS loaded_rows",
        "rejected_rows",
        "key_sum AS id_sum",
        "money_sum",
    )


def reject_report(version: Version) -> DataFrame:
    """Return quarantined row counts and monetary totals by table and reject reason."""
    metrics = union_all(
        row_control_metrics(version[quarantine_of(table.name)], table, [], "reason")
        for table in OPERATIONAL_TABLES
    )
    return metrics.groupBy("table_name", "reason").agg(
        count("*").alias("rejected_rows"), total("money_sum").alias("money_sum")
    )


def _publish_violations(
    violations_store: Store, candidates: Tables, violated: Sequence[Constraint]
) -> None:
    draft = violations_store.blank_draft()

    def write_violations(table: OperationalTable) -> None:
        rows = union_all(
            find_violating_rows(candidates, constraint).withColumn(
                "constraint", lit(str(constraint))
            )
            for constraint in violated
            if constraint.table is table
        )
        draft.replace(table.name, rows.drop("rejected"))

    map_concurrently(
        violations_store.spark,
        {constraint.table for constraint in violated},
        write_violations,
    )
    draft.publish()
