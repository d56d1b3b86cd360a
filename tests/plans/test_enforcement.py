import pyarrow.parquet as pq
import pytest

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.plans.tracking.job import REJECTED_CHANGES_TABLE, apply_valid_changes
from starloom.sources.inputs import read_change_feed, read_snapshot
from tests import hall
from tests.compare import collect_sorted_rows
from tests.hall import format_rows, change


def get_primary_key(table, row: dict) -> tuple:
    return tuple(row[column] for column in table.primary_key)


def compute_expected_reject_reason(tables: dict, table, row: dict) -> str | None:
    def normalise(text):
        return text and text.rstrip(" ").lower()

    key = get_primary_key(table, row)
    rows = tables[table]
    if None in key:
        return "null_key"
    if row["op"] == "D":
        child_columns = [
            (t, c) for t in tables for c, p in t.foreign_keys.items() if p is table
        ]
        is_referenced = key in rows and any(
            (r[c],) == key for t, c in child_columns for r in tables[t].values()
        )
        return "has_children" if is_referenced else None
    if row["op"] == "I" and key in rows:
        return "duplicate_key"
    if any(
        len(row[column] or "") > limit for column, limit in table.max_lengths.items()
    ):
        return "too_long"
    if any(
        normalise(rows[k][c]) == normalise(row[c])
        for c in table.unique
        for k in rows
        if k != key
    ):
        return "not_unique"
    references = [
        (row[column], tables[parent]) for column, parent in table.foreign_keys.items()
    ]
    if any(
        value is not None and (value,) not in parents for value, parents in references
    ):
        return "no_parent"
    return None


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_result_matches_applying_changes_sequentially(spark, store, request, folder):
    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    data_dir = request.getfixturevalue(folder)
    tables = {
        t: {get_primary_key(t, row): row for row in read_rows(t.feed_name)}
        for t in OPERATIONAL_TABLES
    }
    tables_by_feed_name = {table.feed_name: table for table in tables}
    expected_rejects = []
    for change_id, row in sorted(
        {row["change_id"]: row for row in read_rows("oltp_changes")}.items()
    ):
        if not (table := tables_by_feed_name.get(row["table_name"])):
            continue
        if reason := compute_expected_reject_reason(tables, table, row):
            expected_rejects.append((change_id, table.feed_name, reason))
        elif row["op"] == "D":
            tables[table].pop(get_primary_key(table, row), None)
        else:
            tables[table][get_primary_key(table, row)] = row

    actual = apply_valid_changes(
        read_snapshot(spark, data_dir), read_change_feed(spark, data_dir), store
    )
    assert (
        collect_sorted_rows(
            actual[REJECTED_CHANGES_TABLE], "change_id", "table_name", "reason"
        )
        == expected_rejects
    )
    for table, rows in tables.items():
        columns = list(
            dict.fromkeys([*table.primary_key, *table.foreign_keys, *table.unique])
        )
        expected = [
            tuple(rows[key][column] for column in columns) for key in sorted(rows)
        ]
        assert collect_sorted_rows(actual[table.name], *columns) == expected


def test_rejections_cascade_and_rerun_is_idempotent(
    spark, store, hall_tables, many_tasks
):
    feed = hall.feed(
        spark,
        change(1, "staff", "I", staffid=9, staffname="x" * 999),
        change(2, "sessions", "U", sessionid=2, customerid=2, staffid=9),
        change(3, "customers", "D", customerid=1),
        change(4, "customers", "I", customerid=9, customeremail="ARI@example.com "),
        change(5, "customers", "I", customerid=9),
    )
    tables = hall_tables
    for _ in range(2):
        tables = apply_valid_changes(tables, feed, store)
        reasons = format_rows(
            tables[REJECTED_CHANGES_TABLE].select("change_id", "reason")
        )
        assert reasons == [
            "1,too_long",
            "2,no_parent",
            "3,has_children",
            "4,not_unique",
        ]
        assert collect_sorted_rows(tables["customers"], "customerid") == [
            (1,),
            (2,),
            (3,),
            (9,),
        ]
