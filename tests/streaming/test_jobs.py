"""Tests for late data, duplicates and restarts. Full feeds are compared with SQL elsewhere."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr

from starloom.model.operational import CHANGE_FEED, SESSIONS
from starloom.model.warehouse import DIM_CUSTOMER
from starloom.plans.warehouse import sql
from starloom.plans.warehouse.load import draft_load
from starloom.sources.deliveries import stream_lines
from starloom.sources.store import Draft
from starloom.streaming import exports, mirrors, monitors, queries
from tests import hall
from tests.compare import connect, collect_sorted_rows
from tests.hall import format_rows, change, hour


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a function that writes changes, runs a job to completion and returns its tables."""

    def run_job(job, *changes: tuple):
        input_dir = str(tmp_path / "inbox")
        if changes:
            hall.feed(spark, *changes).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        stream = spark.readStream.schema(CHANGE_FEED.schema).parquet(input_dir)
        job(stream).start(store).awaitTermination()
        return store.current()

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_rows_are_processed_exactly_once_after_mid_batch_failure(
    deliver, monkeypatch, published
):
    original_publish = Draft.publish

    def failing_publish(draft: Draft):
        if published:
            original_publish(draft)
        raise ConnectionError

    first, second, third = (
        change(n, "staff", "U", changed_at=hour(0)) for n in (0, 1, 2)
    )
    deliver(monitors.watch_activity, first)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Draft, "publish", failing_publish)
        deliver(monitors.watch_activity, first, second, second)
    tables = deliver(monitors.watch_activity, second, third)
    assert collect_sorted_rows(tables[monitors.ACTIVITY]) == [
        ("oltp_staff", hour(0), 3, 0, 3, 0, 1, 7200)
    ]


def test_checkpoint_mismatch_fails_without_modifying_tables(deliver, store):
    draft = store.draft()
    draft.state.update(stream_id="an earlier stream", batch_no=5)
    draft.publish()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(monitors.watch_activity, change(1, "staff", "U"))
    assert store.current().number == 1


def test_late_change_does_not_overwrite_newer_update_or_delete(
    deliver, store, hall_tables
):
    store.save(sessions=mirrors.build_initial_mirror(hall_tables["sessions"]))
    job = partial(mirrors.track_table, SESSIONS)
    deliver(
        job,
        change(5, "sessions", "U", sessionid=1),
        change(6, "sessions", "D", sessionid=2),
    )
    tables = deliver(job, *(change(n, "sessions", "U", sessionid=n) for n in (1, 2, 3)))
    assert collect_sorted_rows(tables["sessions"], "sessionid", "last_change_id") == [
        (1, 5),
        (3, 3),
        (4, None),
    ]


def test_deleted_customer_surrogate_key_is_not_reused(deliver, store, hall_tables):
    draft_load(hall_tables, store, [DIM_CUSTOMER]).publish()
    deliver(mirrors.sync_customers, change(2, "customers", "D", customerid=3))
    tables = deliver(
        mirrors.sync_customers,
        change(1, "customers", "U", customerid=3),
        change(3, "customers", "I", customerid=7),
    )
    keys = collect_sorted_rows(tables["dim_customer"], "customer_key", "customer_id")
    assert keys == [(1, 1), (2, 2), (4, 7)]
    assert tables.state["dim_customer.last_key"] == 4


def test_streamed_dimension_matches_batch_merge_except_for_new_keys(spark, awkward_dir):
    streamed_keys = {
        row[1:]: row[0]
        for row in collect_sorted_rows(
            queries.stream_sync_dim_customer(spark, awkward_dir)
        )
    }
    connection = connect(awkward_dir)
    assert set(streamed_keys) == {
        row[1:-1] for row in connection.sql(sql.SYNCED_CUSTOMERS).fetchall()
    }
    assert len(set(streamed_keys.values())) == len(streamed_keys)

    initial_keys = {
        row[1]: row[0] for row in connection.sql(sql.LOADED_CUSTOMERS).fetchall()
    }
    deletes_sql = "SELECT customerid FROM oltp_changes WHERE table_name = 'oltp_customers' AND op = 'D'"
    deleted_ids = {
        customer_id for (customer_id,) in connection.sql(deletes_sql).fetchall()
    }
    for (customer_id, *_), key in streamed_keys.items():
        new_key_allowed = customer_id in deleted_ids or customer_id not in initial_keys
        assert key == initial_keys.get(customer_id) or (
            new_key_allowed and key > len(initial_keys)
        )


def test_late_delete_rebuilds_fact_from_first_subsequent_change(
    deliver, store, hall_tables
):
    def make_payment_change(change_id: int, op: str) -> tuple:
        return change(
            change_id, "payments", op, paymentid=1, paymentdate=date(2025, 3, change_id)
        )

    def apply_and_collect_fact(*changes: tuple) -> list[tuple]:
        facts = deliver(mirrors.keep_payment_facts, *changes)[mirrors.PAYMENT_FACTS]
        return collect_sorted_rows(
            facts.filter("payment_id = 1"), "payment_date_key", "source_change_id"
        )

    store.save(
        payment_facts=mirrors.build_initial_payment_facts(hall_tables["payments"])
    )
    assert apply_and_collect_fact(
        make_payment_change(3, "U"), make_payment_change(2, "I")
    ) == [(20250130, None)]
    assert apply_and_collect_fact(make_payment_change(1, "D")) == [(20250302, 2)]
    assert (
        apply_and_collect_fact(make_payment_change(4, "D"), make_payment_change(2, "I"))
        == []
    )


def test_matches_payment_that_arrives_before_its_session(deliver):
    session_insert = change(1, "sessions", "I", sessionid=1, customerid=9)
    payments = [
        change(n, "payments", "I", sessionid=1, paymentid=n) for n in (0, 2, 25, 26)
    ]
    assert (
        deliver(monitors.match_payments, *payments[2:]).row_count(monitors.PAIRS) == 0
    )
    assert (
        deliver(monitors.match_payments, session_insert).row_count(monitors.PAIRS) == 1
    )
    pairs = deliver(monitors.match_payments, session_insert, *payments)[monitors.PAIRS]
    assert format_rows(pairs) == ["1,2,1,9,2,-,3600", "1,25,1,9,25,-,86400"]


def test_event_time_triggers_alert_and_late_close_event_retracts_it(deliver):
    def apply_and_collect_alerts(*changes: tuple) -> list[tuple]:
        alerts = deliver(monitors.watch_overdue, *changes)[monitors.ALERTS]
        return collect_sorted_rows(alerts, "sessionid", "closed_at")

    assert (
        apply_and_collect_alerts(
            *(change(n, "sessions", "I", sessionid=n) for n in (1, 2, 3))
        )
        == []
    )
    assert apply_and_collect_alerts(change(9, "sessions", "U", sessionid=99)) == [
        (1, None),
        (2, None),
    ]
    assert apply_and_collect_alerts(
        change(7, "sessions", "U", sessionid=1, endtime=hour(7)),
        change(10, "sessions", "D", sessionid=2),
    ) == [(2, hour(10)), (3, None)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (mirrors.sync_customers, "customers"),
        (mirrors.keep_payment_facts, "payments"),
        (monitors.match_payments, "sessions"),
        (monitors.watch_overdue, "sessions"),
    ],
)
def test_small_batch_does_not_scan_unrelated_history(
    spark, deliver, store, hall_tables, tmp_path, record, job, table
):
    id_columns = ["customerid", "sessionid", "paymentid"]

    def measure_rows_read(first_id: int, last_id: int) -> int:
        insert = hall.feed(spark, change(0, table, "I"))
        history = insert.withColumn(
            "change_id", explode(expr(f"sequence({first_id}L, {last_id}L)"))
        )
        history = history.withColumns(dict.fromkeys(id_columns, col("change_id")))
        history.write.mode("append").parquet(str(tmp_path / "inbox"))
        deliver(
            job,
            change(last_id + 1, table, "U", **dict.fromkeys(id_columns, last_id + 1)),
        )
        with record() as metrics:
            deliver(
                job,
                change(
                    last_id + 2, table, "I", **dict.fromkeys(id_columns, last_id + 2)
                ),
            )
        return metrics.rows_read

    draft_load(hall_tables, store, [DIM_CUSTOMER]).publish()
    store.save(
        payment_facts=mirrors.build_initial_payment_facts(hall_tables["payments"])
    )
    assert measure_rows_read(100, 1_100) < 100
    assert measure_rows_read(2_000, 11_000) < 100


def test_new_csv_files_are_ingested_exactly_once(spark, store, tmp_path: Path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The last line is intentionally malformed so that it is rejected.
    for name, lines in (
        ("a.csv", hall.LINES[:3]),
        ("b.csv", [*hall.LINES[3:], "6,cut off"]),
    ):
        (input_dir / name).write_text("\n".join(lines))
        exports.import_lines(stream_lines(spark, str(input_dir))).start(
            store
        ).awaitTermination()
    tables = store.current()
    assert format_rows(exports.load_log(tables)) == [
        "a.csv,1,0,2,55.00",
        "b.csv,0,1,6,54.50",
    ]
    assert collect_sorted_rows(tables["export_rows"]) == collect_sorted_rows(
        hall.export(spark)
    )
    assert format_rows(tables["export_rows_rejected"]) == [
        "b.csv,6,cut off,field_count"
    ]
