"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, and much of it is deliberately corrupted.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.model.operational import CHANGE_FEED, OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_LINES, EXPORT_ROWS, TIME_COLUMNS
from starloom.model.table import DATE, DOUBLE, ID, MONEY, TIME, OperationalTable, Table

Records = list[dict[str, Any]]

TEXTS = [
    "",
    " ",
    "Paid",
    " paid ",
    "PAID",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "Ａ",
    "🎱",
]
TEXTS += ["🎱" * 50, "x" * 51, "x" * 101, "x" * 256]
TEXTS += ['say "hi", ok', "back\\slash", "#note", "NULL", "tab\t"]
TIME_TEXTS = [
    "",
    "n/a",
    "2024-02-30",
    "2024-02-29",
    "01/02/2024",
    "2024-1-2",
    "0000-01-01",
]
TIME_TEXTS += [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59.999999",
    "2024-03-10T02:30:00",
]
TIME_TEXTS += [
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01 10:00",
    " 2024-01-01",
]
TIME_TEXTS += [
    "2024-01-01\n",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01 10:00:00Z",
    "２０２４-01-01",
]
NUMBER_TEXTS = [
    "1e3",
    "+1",
    "1.",
    ".5",
    "-",
    " 1",
    "1_000",
    "٣",
    "NaN",
    "-0",
    "007",
    "1.005",
]
NUMBER_TEXTS += [
    "-2.675",
    "99999999.994",
    "99999999.995",
    "9223372036854775808",
    "9" * 400,
]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "-0.01", "-12.25", "99999999.99", "-99999999.99")
]
EMAILS = ["{}@example.com", " {}@EXAMPLE.com ", "{}@example.com ", " "]
PHONES = ["+1 555 01{:02}", "1-555-01{:02}", "555-01{:02}"]
LARGE_ID = 2**62

# Dates just before a year boundary, a DST transition and the cutoffs used by the queries.
SESSION_DATES = [
    "2023-12-31",
    "2024-03-09",
    "2024-06-30",
    "2024-11-30",
    "2025-01-29",
    "2025-02-28",
]
CHANGE_DATES = ["2025-02-28", "2025-03-08", "2025-03-19", "2025-03-22"]

# Cardinality of each key column. ID 1 is the hot key.
ID_COUNTS = {
    "customerid": 40,
    "staffid": 8,
    "tabletypeid": 6,
    "tablenumber": 12,
    "serviceid": 10,
    "sessionid": 220,
    "paymentid": 260,
}


def make_tables(seed: int) -> dict[Table, Records]:
    rng = random.Random(seed)
    tables: dict[Table, Records] = {
        table: _make_snapshot(rng, table) for table in OPERATIONAL_TABLES
    }
    tables[CHANGE_FEED] = _make_change_feed(rng, tables)
    tables[EXPORT_ROWS] = _make_export_rows(rng)
    tables[EXPORT_LINES] = _make_export_lines(rng)
    return tables


def write_tables(output_dir: Path, tables: dict[Table, Records]) -> None:
    for table, records in tables.items():
        name = table.feed_name if isinstance(table, OperationalTable) else table.name
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def _candidate_ids(column: str) -> list[int]:
    return [*range(1, ID_COUNTS[column] - 2), 0, -7, LARGE_ID]


def _random_id(rng: random.Random, column: str) -> int:
    return 1 if rng.random() < 0.3 else rng.choice(_candidate_ids(column))


def _random_timestamp(rng: random.Random, start: datetime, hours: int) -> datetime:
    micros = rng.choice([0, 0, 0, 1, 999_999])
    return start + timedelta(minutes=30 * rng.randrange(2 * hours), microseconds=micros)


def _random_value(rng: random.Random, table: Table, column: str) -> Any:
    data_type = table.fields[column]
    if rng.random() < 0.06:
        return None
    if data_type == ID:
        return _random_id(rng, column)
    if data_type == MONEY:
        return (
            rng.choice(AMOUNTS)
            if rng.random() < 0.15
            else Decimal(rng.randrange(40)) * 5 / 4
        )
    if data_type == DOUBLE:
        return rng.randrange(12) / 4
    if data_type in (TIME, DATE):
        timestamp = _random_timestamp(
            rng, datetime.fromisoformat(rng.choice(SESSION_DATES)), 60
        )
        return (
            timestamp
            if data_type == TIME
            else rng.choice([timestamp.date()] * 9 + [date(1582, 10, 10)])
        )
    if column == "customeremail":
        return rng.choice(EMAILS).format(rng.randrange(40))
    if column == "customerphone":
        return rng.choice(PHONES).format(rng.randrange(30))
    return rng.choice(TEXTS + ["Paid"] * 12 * (column == "paymentstatus"))


def _row(rng: random.Random, table: OperationalTable) -> dict[str, Any]:
    row = {column: _random_value(rng, table, column) for column in table.columns}
    if row.get("starttime") and row.get("endtime"):
        row["endtime"] = _random_timestamp(
            rng, row["starttime"] - timedelta(hours=1), rng.choice([5, 5, 70])
        )
    return row


def _make_snapshot(rng: random.Random, table: OperationalTable) -> Records:
    if len(table.primary_key) == 1:
        keys = [
            (key,)
            for key in _candidate_ids(*table.primary_key)
            if key == 1 or rng.random() < 0.9
        ]
    else:
        keys = sorted(
            {tuple(_random_id(rng, c) for c in table.primary_key) for _ in range(600)}
        )
    rng.shuffle(keys)
    return [
        _row(rng, table) | dict(zip(table.primary_key, key, strict=True))
        for key in keys
    ]


def _make_change_feed(rng: random.Random, snapshots: dict[Table, Records]) -> Records:
    changes = []
    for sequence_number in range(-20, 480):
        (table,) = rng.choices(OPERATIONAL_TABLES, [12, 2, 2, 2, 4, 30, 20, 28])
        row = (
            dict(rng.choice(snapshots[table]))
            if rng.random() < 0.3
            else _row(rng, table)
        )
        for column in ("modifiedon", "endtime"):
            row[column] = row.get(column) if rng.random() < 0.5 else None
        changed_at = _random_timestamp(
            rng, datetime.fromisoformat(rng.choice(CHANGE_DATES)), 40
        )
        changes.append(
            row
            | {
                "change_id": sequence_number * 10**12,
                "table_name": rng.choice(
                    [table.feed_name] * 40 + [table.feed_name.upper(), ""]
                ),
                "op": rng.choice("IIIIIUUUUDDd"),
                "changed_at": changed_at,
                "received_at": _random_timestamp(
                    rng, changed_at - timedelta(hours=1), rng.choice([3, 3, 99])
                ),
            }
        )
    changes += rng.choices(changes, k=60)
    rng.shuffle(changes)
    return changes


def _make_export_rows(rng: random.Random) -> Records:
    rows = []
    for session_id in [*range(150), None, -3, LARGE_ID, LARGE_ID + 1, LARGE_ID + 2]:
        customer_id = rng.randrange(90)
        staff_id = rng.randrange(70)
        table_number = rng.randrange(60)
        start = _random_timestamp(rng, datetime(2024, 3, 9), 60)
        hours = rng.choice([0.0, 0.5, 1.25, 2.0, None, float("nan")])
        session_values = [
            session_id,
            f"Name {customer_id}",
            f"c{customer_id}@example.com",
            f"555-{customer_id}",
        ]
        session_values += [
            f"Staff {staff_id}",
            f"Role {staff_id % 3}",
            table_number,
            f"Type {table_number % 5}",
            Decimal(table_number),
        ]
        for _ in range(rng.randint(1, 3)):
            service_id = rng.randrange(40)
            timestamps = [
                start.isoformat(rng.choice(" T")),
                str(start + timedelta(hours=2)),
            ]
            payment_date = rng.choice([str(start.date()), str(start)])
            detail_values = [
                f"Service {service_id}",
                Decimal(service_id),
                payment_date,
                rng.choice(AMOUNTS),
                "Paid",
            ]
            values = [
                *session_values,
                *timestamps,
                hours,
                Decimal("20.50"),
                *detail_values,
            ]
            row = dict(zip(EXPORT_ROWS.columns, values, strict=True))
            while rng.random() < 0.3:
                column = rng.choice(EXPORT_ROWS.columns)
                row[column] = rng.choice(
                    [None, _corrupt_value(rng, column, row[column])]
                )
            rows.append(row)
    rows += [rows[i] | {"payment_date": text} for i, text in enumerate(TIME_TEXTS)]
    rows += [
        rows[5] | {"session_id": 900, "total_time_hours": zero} for zero in (0.0, -0.0)
    ]
    rows += [dict.fromkeys(EXPORT_ROWS.columns), *rng.choices(rows, k=20)]
    rng.shuffle(rows)
    return rows


def _corrupt_value(rng: random.Random, column: str, value: Any) -> Any:
    if column in TIME_COLUMNS:
        return rng.choice(TIME_TEXTS)
    numeric_values = {ID: [-1, 777], MONEY: AMOUNTS, DOUBLE: [float("inf"), 0.25]}
    string_values = [*TEXTS, *[f"{value}".upper(), f"{value}  "] * 9]
    return rng.choice(numeric_values.get(EXPORT_ROWS.fields[column], string_values))


def _make_export_lines(rng: random.Random) -> Records:
    def to_csv_line(row: dict[str, Any]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(row.values())
        return buffer.getvalue().removesuffix("\r\n")

    rows = _make_export_rows(rng)
    for column in ("session_id", "payment_amount", "total_time_hours"):
        rows += [rng.choice(rows[:300]) | {column: text} for text in NUMBER_TEXTS]
    lines = list(map(to_csv_line, rows))
    for injected_text in ['"', ",", "\n", "\r", '""', " ", "\\"] * 6:
        line = to_csv_line(rng.choice(rows))
        offset = rng.randrange(len(line))
        lines += [line[:offset] + injected_text + line[offset:], line[:offset]]
    header = ",".join(EXPORT_ROWS.columns)
    lines += [None, "", " ", header, header + " "]
    lines += ["\N{BYTE ORDER MARK}" + lines[0], f"{lines[1]}\n{lines[2]}"]
    file_names = [
        "a.csv",
        "a.csv",
        "A.csv",
        "001.csv",
        "_b.csv",
        "",
        "c/d e%.csv",
        "é" * 200,
    ]
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "line_text": line}
        for line_id, line in enumerate(lines)
    ]
