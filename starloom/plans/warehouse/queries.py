"""Load and sync a warehouse from a data directory. Each run writes to a new store on shared storage.

Sync queries first load the snapshot, then merge in the snapshot with the change feed applied.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.times import timestamp_literal
from starloom.model import warehouse as model
from starloom.model.table import WarehouseTable, with_ancestors
from starloom.operators.frames import Tables, union_all
from starloom.plans.warehouse.load import (
    create_empty_warehouse,
    draft_load,
    load,
    warehouse_totals,
)
from starloom.plans.warehouse.mart import publish_mart
from starloom.plans.warehouse.rows import ROW_BUILDERS
from starloom.plans.warehouse.sync import merge_tables, sync, sync_incremental
from starloom.sources.inputs import read_current_tables, read_change_feed, read_snapshot
from starloom.sources.store import Store


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight tables from the snapshot and report their control totals."""
    store = Store.fresh(spark, "warehouse")
    return warehouse_totals(load(read_snapshot(spark, data_dir), store))


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all eight tables and report the merge metrics and publish status."""
    store = Store.fresh(spark, "warehouse")
    load(read_snapshot(spark, data_dir), store)
    return sync(read_current_tables(spark, data_dir), store).report()


def sync_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same tables as a full sync, comparing only rows the change feed may have affected."""
    store = Store.fresh(spark, "warehouse")
    load(read_snapshot(spark, data_dir), store)
    run = sync_incremental(
        read_current_tables(spark, data_dir), read_change_feed(spark, data_dir), store
    )
    return run.report().drop("matched")


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse, populate it with a regular sync and report its control totals."""
    store = Store.fresh(spark, "warehouse")
    create_empty_warehouse(store)
    return warehouse_totals(
        sync(read_current_tables(spark, data_dir), store).require_published()
    )


def sync_warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 3, 10), datetime(2025, 3, 20)),
    interrupted_run: int = 2,
) -> DataFrame:
    """Simulate failure recovery: sync to each cutoff, then to the latest state, interrupting one run.

    Reports the control totals of the current version after each run.
    """
    store = Store.fresh(spark, "warehouse")
    load(read_snapshot(spark, data_dir), store)
    cutoff_snapshots = [_read_as_of(spark, data_dir, cutoff) for cutoff in cutoffs]
    reports = []
    for run_no, source in enumerate(
        [*cutoff_snapshots, read_current_tables(spark, data_dir)], start=1
    ):
        if run_no == interrupted_run:
            merge_tables(source, store.draft(), model.DIMENSIONS)
            store = Store(spark, store.root)
        published = lit(sync(source, store).published).alias("published")
        totals = warehouse_totals(store.current())
        reports.append(totals.select(lit(run_no).alias("run_no"), "*", published))
    return union_all(reports)


def check_delete_restrict(
    spark: SparkSession, data_dir: str, loaded_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Sync a warehouse loaded as of ``loaded_at`` and report which deletes are blocked by facts."""
    store = Store.fresh(spark, "warehouse")
    load(_read_as_of(spark, data_dir, loaded_at), store)
    return sync(read_current_tables(spark, data_dir), store).restricted_deletes()


def restate_warehouse(
    spark: SparkSession, data_dir: str, loaded_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Sync a warehouse loaded as of ``loaded_at``, restating facts to resolve blocked deletes."""
    store = Store.fresh(spark, "warehouse")
    load(_read_as_of(spark, data_dir, loaded_at), store)
    return sync(read_current_tables(spark, data_dir), store, restate=True).report()


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension."""
    return _load_table(spark, data_dir, model.DIM_CUSTOMER)


def load_dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff dimension."""
    return _load_table(spark, data_dir, model.DIM_STAFF)


def load_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the playing-table dimension, excluding tables that have no type."""
    return _load_table(spark, data_dir, model.DIM_TABLE)


def load_dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the service dimension."""
    return _load_table(spark, data_dir, model.DIM_SERVICE)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension, which contains only dates present in the source."""
    return _load_table(spark, data_dir, model.DIM_DATE)


def load_fact_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session fact table, looking up surrogate keys in the stored dimensions."""
    return _load_table(spark, data_dir, model.FACT_SESSION)


def load_fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment fact table, looking up surrogate keys in the stored session facts."""
    return _load_table(spark, data_dir, model.FACT_PAYMENT)


def load_fact_session_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session-service bridge table, recording each service's cost at load time."""
    return _load_table(spark, data_dir, model.FACT_SESSION_SERVICE)


def sync_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer dimension, marking each row as inserted, updated or unchanged."""
    return _sync_table(spark, data_dir, model.DIM_CUSTOMER)


def sync_dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staff dimension, marking each row as inserted, updated or unchanged."""
    return _sync_table(spark, data_dir, model.DIM_STAFF)


def sync_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the playing-table dimension. Renaming a type updates every table of that type."""
    return _sync_table(spark, data_dir, model.DIM_TABLE)


def sync_dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the service dimension, marking each row as inserted, updated or unchanged."""
    return _sync_table(spark, data_dir, model.DIM_SERVICE)


def sync_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the date dimension, marking each date as inserted, matched or retained."""
    return _sync_table(spark, data_dir, model.DIM_DATE)


def sync_fact_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the session fact table. New rows are inserted; matched rows keep their original values."""
    return _sync_table(spark, data_dir, model.FACT_SESSION)


def sync_fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payment fact table. New rows are inserted; matched rows keep their original values."""
    return _sync_table(spark, data_dir, model.FACT_PAYMENT)


def sync_fact_session_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bridge table. New pairs get the current cost; matched pairs keep their original cost."""
    return _sync_table(spark, data_dir, model.FACT_SESSION_SERVICE)


def load_session_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the denormalised session mart, with one row per session fact, partitioned by month."""
    return publish_mart(read_snapshot(spark, data_dir), Store.fresh(spark, "mart"))


def _read_as_of(spark: SparkSession, data_dir: str, cutoff: datetime) -> Tables:
    return read_current_tables(
        spark, data_dir, col("changed_at") < timestamp_literal(cutoff)
    )


def _with_dependencies(table: WarehouseTable) -> list[WarehouseTable]:
    """Return the table and its key lookup dependencies. Date keys are computed, not looked up."""
    return [t for t in with_ancestors(table) if t.surrogate_key or t is table]


def _load_table(spark: SparkSession, data_dir: str, table: WarehouseTable) -> DataFrame:
    store = Store.fresh(spark, "warehouse")
    draft = draft_load(read_snapshot(spark, data_dir), store, _with_dependencies(table))
    return draft.publish()[table.name]


def _sync_table(spark: SparkSession, data_dir: str, table: WarehouseTable) -> DataFrame:
    store = Store.fresh(spark, "warehouse")
    tables = _with_dependencies(table)
    draft_load(read_snapshot(spark, data_dir), store, tables).publish()
    draft = store.draft()
    merges = merge_tables(read_current_tables(spark, data_dir), draft, tables)
    return merges[table].with_actions(draft.publish()[table.name])
