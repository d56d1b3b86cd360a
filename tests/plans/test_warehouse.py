import shutil

import pytest

from starloom.model.operational import OPERATIONAL_TABLES, PAYMENTS
from starloom.model.warehouse import FACT_PAYMENT, WAREHOUSE_TABLES
from starloom.operators.changes import get_current_tables
from starloom.operators.verification import ConstraintError
from starloom.plans.tracking.job import apply_feed, changes_since
from starloom.plans.warehouse.load import SOURCE, create_empty_warehouse, load
from starloom.plans.warehouse.mart import publish_mart
from starloom.plans.warehouse.rows import ROW_BUILDERS
from starloom.plans.warehouse.sync import catch_up, sync, sync_incremental
from starloom.sources.inputs import read_snapshot
from starloom.sources.store import Store
from tests import hall
from tests.compare import collect_sorted_rows
from tests.hall import format_rows, change

EXPECTED_LOADED_ROWS = {
    "dim_customer": [
        "1,1,Ari,ari@example.com,-",
        "2,2,Bo,bo@example.com,555-0002",
        "3,3,Cy,cy@example.com,555-0003",
    ],
    "dim_staff": ["1,1,Kai,Manager", "2,2,Lee,Cashier"],
    "dim_table": ["1,1,Pool,10.00", "2,2,Snooker,15.00", "3,3,Pool,12.00"],
    "dim_service": ["1,1,Cue hire,3.00", "2,2,Drinks,4.50"],
    "dim_date": [
        "20250130,2025-01-30,2025,1,30",
        "20250131,2025-01-31,2025,1,31",
        "20250201,2025-02-01,2025,2,1",
        "20250202,2025-02-02,2025,2,2",
        "20250203,2025-02-03,2025,2,3",
        "20250205,2025-02-05,2025,2,5",
    ],
    "fact_session": [
        "1,1,2,1,1,20250130,20250130,2.0,27.50",
        "2,2,1,2,2,20250131,20250201,1.5,22.50",
        "3,3,2,1,2,20250202,-,-,-",
    ],
    "fact_payment": [
        "1,1,1,20250130,27.50,Paid",
        "2,2,2,20250201,10.00,Paid",
        "3,3,2,20250201,12.50,Pending",
    ],
    "fact_session_service": ["1,1,3.00", "1,2,4.50"],
}


@pytest.fixture(scope="module")
def first_load(spark, hall_tables):
    return load(hall_tables, Store.fresh(spark, "warehouse"))


@pytest.fixture
def warehouse(first_load, store) -> Store:
    """Return a copy of the sample warehouse that a test can safely modify."""
    shutil.copytree(first_load.store.root, store.root)
    return store


@pytest.fixture
def after(spark, hall_tables):
    """Return a function that applies change events to the sample tables."""
    return lambda *changes: get_current_tables(
        hall_tables, hall.feed(spark, *changes), OPERATIONAL_TABLES
    )


def collect_warehouse_rows(version) -> dict[str, list[str]]:
    return {table.name: format_rows(version[table.name]) for table in WAREHOUSE_TABLES}


def test_full_load_produces_expected_rows_and_schemas(first_load):
    assert collect_warehouse_rows(first_load) == EXPECTED_LOADED_ROWS
    assert all(
        first_load[table.name].schema == table.schema for table in WAREHOUSE_TABLES
    )


def test_sync_into_empty_tables_matches_full_load(warehouse, hall_tables, first_load):
    empty = create_empty_warehouse(warehouse)
    assert [empty.row_count(table.name) for table in WAREHOUSE_TABLES] == [0] * 8
    synced = sync(hall_tables, warehouse).require_published()
    assert (collect_warehouse_rows(synced), synced.state) == (
        EXPECTED_LOADED_ROWS,
        first_load.state,
    )


def test_sync_requires_existing_warehouse(store, hall_tables):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        sync(hall_tables, store)


def test_sync_updates_dimensions_but_not_existing_facts(warehouse, after):
    source = after(
        change(1, "table_types", "U", tabletypeid=1, typename="Pool 9ft"),
        change(2, "services", "U", serviceid=2, servicename="Drinks", servicecost=5),
        change(3, "session_services", "I", sessionid=2, serviceid=2),
        change(4, "payments", "U", paymentid=3, sessionid=2, paymentstatus="Paid"),
    )
    first_sync = sync(source, warehouse).require_published()
    assert collect_warehouse_rows(first_sync) == EXPECTED_LOADED_ROWS | {
        "dim_table": ["1,1,Pool 9ft,10.00", "2,2,Snooker,15.00", "3,3,Pool 9ft,12.00"],
        "dim_service": ["1,1,Cue hire,3.00", "2,2,Drinks,5.00"],
        "fact_session_service": ["1,1,3.00", "1,2,4.50", "2,2,5.00"],
    }
    second_sync = sync(source, warehouse).require_published()
    assert (second_sync.entries, second_sync.state) == (
        first_sync.entries,
        first_sync.state,
    )


def test_parent_and_children_are_deleted_and_surrogate_keys_not_reused(
    warehouse, after, hall_tables
):
    source = after(
        change(1, "sessions", "D", sessionid=2),
        change(2, "sessions", "D", sessionid=3),
        change(3, "staff", "D", staffid=2),
    )
    result = sync(source, warehouse)
    assert format_rows(result.restricted_deletes()) == [
        "dim_staff,2,2,0,False",
        "fact_session,2,2,0,False",
    ]
    assert (
        format_rows(result.require_published()["dim_date"])
        == EXPECTED_LOADED_ROWS["dim_date"]
    )

    restored = sync(hall_tables, warehouse).require_published()
    keys = collect_sorted_rows(
        restored["fact_session"], "session_id", "session_key", "staff_key"
    )
    assert keys == [(1, 1, 1), (2, 4, 3), (3, 5, 3)]
    keys = collect_sorted_rows(restored["fact_payment"], "payment_key", "session_key")
    assert keys == [(1, 1), (4, 4), (5, 4)]


def test_incremental_sync_propagates_parent_changes_to_descendants(
    spark, warehouse, after, hall_tables
):
    deletes = [
        change(1, "table_types", "D", tabletypeid=2),
        change(2, "services", "D", serviceid=1),
    ]
    delete_result = sync_incremental(
        after(*deletes), hall.feed(spark, *deletes), warehouse
    )
    assert collect_sorted_rows(delete_result.after["fact_session"], "session_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(delete_result.after["fact_payment"], "payment_id") == [
        (1,)
    ]
    assert format_rows(delete_result.after["fact_session_service"]) == ["1,2,4.50"]

    feed = hall.feed(
        spark,
        change(3, "table_types", "I", tabletypeid=2),
        change(4, "services", "I", serviceid=1),
    )
    restored = sync_incremental(hall_tables, feed, warehouse).require_published()
    assert collect_sorted_rows(restored["fact_payment"], "session_key") == [
        (1,),
        (4,),
        (4,),
    ]
    assert format_rows(restored["fact_session_service"]) == ["1,2,4.50", "1,3,3.00"]


def test_existing_fact_blocks_parent_delete_until_restated(warehouse, after):
    source = after(
        change(1, "sessions", "U", sessionid=2, customerid=2, tablenumber=2, staffid=2),
        change(2, "customers", "D", customerid=1),
    )
    rejected_sync = sync(source, warehouse)
    assert format_rows(rejected_sync.restricted_deletes()) == [
        "dim_customer,1,1,1,True"
    ]
    assert collect_sorted_rows(
        rejected_sync.report().filter("dangling > 0"), "table_name"
    ) == [("fact_session",)]
    with pytest.raises(ConstraintError, match=r"fact_session\(customer_key\)"):
        rejected_sync.require_published()
    assert warehouse.current().number == 1

    restated = sync(source, warehouse, restate=True).require_published()
    keys = collect_sorted_rows(restated["fact_session"], "session_key", "customer_key")
    assert keys == [(1, 2), (2, 2), (3, 2)]


def test_interrupted_sync_leaves_warehouse_unchanged(
    spark, warehouse, after, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    source = after(
        change(1, "customers", "I", customerid=9),
        change(2, "sessions", "I", sessionid=9, customerid=9, tablenumber=1, staffid=1),
    )
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setitem(ROW_BUILDERS, FACT_PAYMENT, raise_connection_error)
        sync(source, warehouse)
    reopened_store = Store(spark, warehouse.root)
    assert collect_warehouse_rows(reopened_store.current()) == EXPECTED_LOADED_ROWS

    facts = sync(source, reopened_store).require_published()["fact_session"]
    assert format_rows(facts) == [
        *EXPECTED_LOADED_ROWS["fact_session"],
        "4,9,4,1,1,-,-,-,-",
    ]


def test_load_fails_on_duplicate_source_key(warehouse, hall_tables):
    source = {**hall_tables, "staff": hall_tables["staff"].union(hall_tables["staff"])}
    with pytest.raises(ConstraintError, match=r"unique key dim_staff\(staff_id\)"):
        load(source, warehouse)
    assert warehouse.current().number == 1


def test_sync_fails_on_conflicting_source_rows(warehouse, hall_tables):
    customers = hall_tables["customers"]
    conflicting_customer = customers.filter("customerid = 1").replace("Ari", "Impostor")
    with pytest.raises(
        ConstraintError, match=r"2 rows break .* dim_customer\(customer_id\)"
    ):
        sync(
            {**hall_tables, "customers": customers.union(conflicting_customer)},
            warehouse,
        )
    assert warehouse.current().number == 1


@pytest.mark.parametrize("new_id", ["9L", "CAST(NULL AS long)"])
def test_sync_fails_on_duplicate_or_null_new_key(warehouse, hall_tables, new_id):
    payments = hall_tables["payments"]
    new_payments = payments.filter("paymentid <= 2").selectExpr(
        new_id, *payments.columns[1:]
    )
    with pytest.raises(
        ConstraintError, match=r"^2 rows break .* fact_payment\(payment_id\)"
    ):
        sync({**hall_tables, "payments": payments.union(new_payments)}, warehouse)
    assert warehouse.current().number == 1


def test_sync_compares_facts_without_aggregation(warehouse, hall_tables, record):
    with record() as metrics:
        assert (
            collect_warehouse_rows(sync(hall_tables, warehouse).require_published())
            == EXPECTED_LOADED_ROWS
        )
    aggregates = [
        node["simpleString"]
        for node in metrics.operators()
        if "Aggregate" in node["nodeName"]
    ]
    assert not [agg for agg in aggregates if "session_" in agg or "payment_id" in agg]


def test_incremental_sync_fails_on_restricted_delete(spark, warehouse, after):
    changes = [
        change(1, "sessions", "U", sessionid=2, customerid=2, tablenumber=2, staffid=2),
        change(2, "customers", "D", customerid=1),
    ]
    with pytest.raises(
        ConstraintError, match=r"^1 rows break .* fact_session\(customer_key\)$"
    ):
        sync_incremental(
            after(*changes), hall.feed(spark, *changes), warehouse
        ).require_published()
    assert warehouse.current().number == 1


def test_single_delete_writes_patch_without_rewriting_tables(
    spark, sample_dir, store, record
):
    snapshot = read_snapshot(spark, sample_dir)
    loaded = load(snapshot, store)
    store_copy = Store(spark, shutil.copytree(store.root, f"{store.root}-twin"))
    sessions_with_payments = loaded["fact_session"].join(
        loaded["fact_payment"], "session_key"
    )
    feed = hall.feed(
        spark,
        change(1, "sessions", "D", sessionid=sessions_with_payments.first().session_id),
    )
    source = get_current_tables(snapshot, feed, OPERATIONAL_TABLES)
    with record() as incremental_metrics:
        patched = sync_incremental(source, feed, store).require_published()
    with record() as full_metrics:
        rewritten = sync(source, store_copy).require_published()

    assert (
        collect_warehouse_rows(patched)
        == collect_warehouse_rows(rewritten)
        != collect_warehouse_rows(loaded)
    )
    assert all(
        patched.entries[name].folders == loaded.entries[name].folders for name in loaded
    )
    assert incremental_metrics.rows_written < 100
    assert incremental_metrics.rows_read < full_metrics.rows_read / 2
    assert collect_warehouse_rows(
        sync(source, store).require_published()
    ) == collect_warehouse_rows(rewritten)


def test_catch_up_applies_pending_feeds_without_full_sync(
    spark, store, hall_tables, monkeypatch
):
    monkeypatch.delattr("starloom.plans.warehouse.sync.sync")
    source_store = Store(
        spark, shutil.copytree(hall_tables.store.root, f"{store.root}-source")
    )
    load(source_store.current(), store)
    for number in (1, 2):
        feed = hall.feed(spark, change(number, "payments", "D", paymentid=number))
        apply_feed(source_store.current(), feed, source_store, [PAYMENTS])
    synced = catch_up(source_store.current(), store).require_published()
    assert collect_sorted_rows(synced["fact_payment"], "payment_id") == [(3,)]
    assert changes_since(source_store.current(), synced.state[SOURCE]).isEmpty()

    rewritten = source_store.save(staff=hall_tables["staff"])
    assert changes_since(rewritten, synced.state[SOURCE]) is None
    next_version = apply_feed(rewritten, feed, source_store, [PAYMENTS])
    assert changes_since(next_version, synced.state[SOURCE]) is None


def test_publish_mart_overwrites_only_selected_month_partition(
    store, hall_tables, after
):
    publish_mart(hall_tables, store)
    updated_source = after(
        change(1, "customers", "U", customerid=2, customername="Bob")
    )
    assert format_rows(publish_mart(updated_source, store, months=[202502])) == [
        "1,202501,Bo,Kai,Pool,27.50,1,27.50,['Cue hire', 'Drinks'],7.50",
        "2,202501,Ari,Lee,Snooker,22.50,2,10.00,[],0.00",
        "3,202502,Bob,Lee,Pool,-,0,0.00,[],0.00",
    ]
