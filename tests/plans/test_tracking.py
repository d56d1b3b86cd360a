from starloom.model.operational import (
    CUSTOMERS,
    OPERATIONAL_TABLES,
    SESSIONS,
    TABLE_TYPES,
)
from starloom.operators.changes import get_audited_rows
from starloom.plans.tracking.extracts import extract_incremental
from starloom.plans.tracking.history import build_row_history
from starloom.plans.tracking.job import apply_feed, compact_feed
from starloom.plans.tracking.totals import build_totals, refresh_totals
from starloom.sources.inputs import read_change_feed, read_snapshot
from tests import hall
from tests.compare import assert_same_table, collect_sorted_rows
from tests.hall import LOADED_AT, format_rows, change, hour


def test_audit_timestamps_differ_for_tracked_and_untracked_tables(
    spark, store, hall_tables
):
    feed = hall.feed(
        spark,
        change(
            3, "customers", "U", customerid=2, customername="Bo", modifiedon=hour(99)
        ),
        change(2, "customers", "D", customerid=3),
        change(
            1, "customers", "U", customerid=3, customername="arrives after its delete"
        ),
        change(4, "table_types", "U", tabletypeid=1, typename="Renamed"),
        change(5, "table_types", "U", tabletypeid=2, modifiedon=hour(99)),
        change(6, "table_types", "I", tabletypeid=3, typename="New"),
        change(7, "table_types", "U", tabletypeid=3, typename="Newer"),
    )
    tables = hall_tables
    for _ in range(2):
        tables = apply_feed(tables, feed, store, [CUSTOMERS, TABLE_TYPES])
        audit_timestamps = collect_sorted_rows(
            tables["customers"], "customername", "modifiedon"
        )
        assert audit_timestamps == [("Ari", LOADED_AT), ("Bo", hour(3))]
        assert collect_sorted_rows(tables["table_types"]) == [
            (1, "Renamed", LOADED_AT),
            (2, None, hour(99)),
            (3, "Newer", hour(6)),
        ]


def test_applying_feed_in_batches_matches_single_pass(spark, store, awkward_dir):
    snapshot = read_snapshot(spark, awkward_dir)
    feed = read_change_feed(spark, awkward_dir)
    tables = snapshot
    for batch_id in range(3):
        tables = apply_feed(
            tables, feed.filter(f"pmod(hash(received_at), 3) = {batch_id}"), store
        )
    for table in OPERATIONAL_TABLES:
        expected = get_audited_rows(snapshot[table.name], feed, table)
        assert_same_table(tables[table.name].toArrow(), expected.toArrow())


def test_deleted_row_is_restored_only_by_newer_change(spark, store, hall_tables):
    deletes = change(6, "customers", "D", customerid=1), change(
        7, "table_types", "D", tabletypeid=1
    )
    updates = change(5, "customers", "U", customerid=1), change(
        8, "table_types", "U", tabletypeid=1
    )
    tables = hall_tables
    for changes in deletes, updates:
        tables = apply_feed(
            tables, hall.feed(spark, *changes), store, [CUSTOMERS, TABLE_TYPES]
        )
    assert collect_sorted_rows(tables["customers"], "customerid") == [(2,), (3,)]
    assert collect_sorted_rows(tables["table_types"])[0] == (1, None, LOADED_AT)


def test_compaction_stores_latest_values_per_key(spark, store):
    update = change(2, "staff", "U", staffid=7, staffname="Last")
    feed = hall.feed(
        spark, update, update, change(1, "staff", "I", staffid=7, staffname="First")
    )
    assert format_rows(compact_feed(feed, store)) == ["oltp_staff,7,2,1,2,insert"]
    assert collect_sorted_rows(
        store.current()["oltp_staff"], "staffid", "staffname"
    ) == [(7, "Last")]


def test_incremental_extract_returns_all_rows_then_only_changes(
    spark, store, hall_tables
):
    feed = hall.feed(
        spark,
        change(1, "sessions", "U", sessionid=1),
        change(2, "sessions", "D", sessionid=2),
    )
    updated_sessions = get_audited_rows(hall_tables["sessions"], feed, SESSIONS)
    extracts = [
        extract_incremental(df, SESSIONS, store)
        for df in (hall_tables["sessions"], updated_sessions, updated_sessions)
    ]
    assert [
        collect_sorted_rows(extract, "sessionid", "action") for extract in extracts
    ] == [
        [(session_id, "upsert") for session_id in (1, 2, 3, 4)],
        [(1, "upsert"), (2, "delete")],
        [],
    ]
    assert store.current().state["mark"] == str(hour(1))


def test_row_history_tracks_versions_of_frequently_changed_row(
    spark, frame, many_tasks
):
    names = ["a", "a", "b", None, None, "b"] * 40
    changes = [
        change(
            change_id,
            "customers",
            "U" if name else "D",
            customerid=1,
            customername=name,
        )
        for change_id, name in enumerate(names)
    ]
    snapshot = frame([(1, "a", None, None, None)], CUSTOMERS.schema)
    history = build_row_history(
        snapshot, hall.feed(spark, *changes, *changes[::7]), CUSTOMERS
    )
    expected = []
    for start in range(0, len(names), 6):
        expected += [
            ("a", hour(start) if start else None, hour(start + 2)),
            ("b", hour(start + 2), hour(start + 3)),
            ("b", hour(start + 5), hour(start + 6) if start + 6 < len(names) else None),
        ]
    assert collect_sorted_rows(
        history, "version_no", "customername", "valid_from", "valid_to"
    ) == [
        (version_no, *version) for version_no, version in enumerate(expected, start=1)
    ]


def test_refresh_totals_applies_reassigned_and_deleted_sessions_once(
    spark, store, hall_tables
):
    sessions = hall_tables["sessions"]
    feed = hall.feed(
        spark,
        change(1, "sessions", "U", sessionid=3, customerid=9),
        change(2, "sessions", "D", sessionid=4),
    )
    build_totals(sessions, store)
    assert format_rows(refresh_totals(sessions, feed, store)) == [
        "1,1,22.50,2025-01-31 23:00:00,unchanged",
        "2,1,27.50,2025-01-30 18:00:00,updated",
        "9,1,0.00,-,inserted",
    ]
    refreshed = store.current()
    assert (
        collect_sorted_rows(refresh_totals(sessions, feed, store), "action")
        == [("unchanged",)] * 3
    )
    assert (
        store.current().entries["customer_totals"]
        == refreshed.entries["customer_totals"]
    )
