"""Full load: rebuild the warehouse, assigning surrogate keys from 1 in business key order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model.table import WarehouseTable
from starloom.model.warehouse import (
    DIM_DATE,
    DIMENSIONS,
    FACT_PAYMENT,
    FACT_SESSION,
    FACT_SESSION_SERVICE,
    WAREHOUSE_TABLES,
)
from starloom.operators.frames import Tables
from starloom.operators.numbering import number_by_key
from starloom.operators.totals import control_totals, totals_by_table
from starloom.operators.verification import validate_key_constraints
from starloom.plans.warehouse.rows import SOURCE_TABLES, ROW_BUILDERS
from starloom.runtime.parallel import Result, map_concurrently, run_concurrently
from starloom.sources.store import Draft, Store, Version, get_version_id

# Each stage looks up keys from earlier stages. Tables within a stage are written concurrently.
STAGES = (DIMENSIONS, (FACT_SESSION,), (FACT_PAYMENT, FACT_SESSION_SERVICE))

# State key for the ID of the source version that the warehouse is in sync with.
SOURCE = "source"


def last_key_state_name(table: WarehouseTable) -> str:
    """Return the state key that holds the table's last assigned surrogate key."""
    return f"{table.name}.last_key"


def run_in_stages(
    spark: SparkSession,
    tables: Sequence[WarehouseTable],
    action: Callable[[WarehouseTable], Result],
) -> dict[WarehouseTable, Result]:
    """Run ``action`` on each table in key lookup dependency order.

    Date keys are computed, so no table waits for the date dimension, which scans both facts.
    """
    ordered_tables = [table for stage in STAGES for table in stage if table in tables]

    def run_stages(subset: Sequence[WarehouseTable]) -> dict[WarehouseTable, Result]:
        results = {}
        for stage in STAGES:
            results |= map_concurrently(
                spark, [table for table in stage if table in subset], action
            )
        return results

    date_results, other_results = run_concurrently(
        spark,
        lambda: run_stages([table for table in ordered_tables if table is DIM_DATE]),
        lambda: run_stages(
            [table for table in ordered_tables if table is not DIM_DATE]
        ),
    )
    return {table: (date_results | other_results)[table] for table in ordered_tables}


def load(source: Tables, store: Store) -> Version:
    """Replace all eight tables.

    A key violation raises ``ConstraintError`` and nothing is published.
    """
    draft = draft_load(source, store)
    validate_key_constraints(draft, WAREHOUSE_TABLES)
    return draft.publish()


def draft_load(
    source: Tables, store: Store, tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES
) -> Draft:
    """Write ``tables`` to a blank draft. They must include all of their key lookup dependencies."""
    draft = store.blank_draft()
    draft.state[SOURCE] = get_version_id(source)

    def write_table(table: WarehouseTable) -> None:
        df = ROW_BUILDERS[table](source, draft)
        if table.surrogate_key:
            source_table, (business_key,) = SOURCE_TABLES[table], table.business_key
            source_keys = source[source_table.name].select(*source_table.primary_key)
            df = number_by_key(df, business_key, table.surrogate_key, source_keys)
        draft.replace(table.name, df.select(*table.columns))
        if table.surrogate_key:
            draft.state[last_key_state_name(table)] = draft.row_count(table.name)

    run_in_stages(store.spark, tables, write_table)
    return draft


def create_empty_warehouse(store: Store) -> Version:
    """Replace any existing warehouse with eight empty, typed tables and reset surrogate keys."""
    draft = store.blank_draft()
    map_concurrently(
        store.spark,
        WAREHOUSE_TABLES,
        lambda table: draft.create(table.name, table.schema),
    )
    draft.state.update(
        {last_key_state_name(t): 0 for t in WAREHOUSE_TABLES if t.surrogate_key}
    )
    return draft.publish()


def warehouse_totals(warehouse: Tables, *extra_metrics: DataFrame) -> DataFrame:
    """Return control totals per table: ``row_count`` and the sums of key and monetary columns."""
    metrics = [
        control_totals(
            warehouse[table.name],
            table,
            [name for name in table.columns if name.endswith("_key")],
        )
        for table in WAREHOUSE_TABLES
    ]
    return totals_by_table([*metrics, *extra_metrics], WAREHOUSE_TABLES)
