"""A synthetic pool hall dataset, small enough to compute expected results by hand.

Session 1 has two services and a duplicate row, session 2 crosses midnight and has two payments,
session 3 is still open, session 4 has no table and session 5 has no email.
"""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.model.operational import CHANGE_FEED
from starloom.model.staging import EXPORT_ROWS
from starloom.operators.frames import literal_rows
from starloom.sources.deliveries import parse_lines

LOADED_AT = datetime(2025, 3, 1)

_CUSTOMER_BO = "Bo,bo@example.com,555-0002"
_FIRST_SESSION = f"1,{_CUSTOMER_BO},Kai,Manager,1,Pool,10.00,2025-01-30 18:00:00,2025-01-30 20:00:00,2.0,27.50"
_SECOND_SESSION = (
    "2,Ari,ari@example.com,,Lee,Cashier,2,Snooker,15.00,"
    "2025-01-31 23:00:00,2025-02-01 00:30:00,1.5,22.50"
)

LINES = [
    ",".join(EXPORT_ROWS.columns),
    f"{_FIRST_SESSION},Drinks,4.50,2025-01-30,27.50,Paid",
    f"{_FIRST_SESSION},Cue hire,3.00,2025-01-30,27.50,Paid",
    f"{_FIRST_SESSION},Cue hire,3.00,2025-01-30,27.50,Paid",
    f"{_SECOND_SESSION},,,2025-02-01,12.50,Pending",
    f"{_SECOND_SESSION},,,2025-02-01,10.00,Paid",
    f"3,{_CUSTOMER_BO},Lee,Cashier,1,Pool,10.00,2025-02-02 12:00:00,,,,,,,,",
    "4,Cy,cy@example.com,555-0003,Kai,Manager,,,,2025-02-03 15:00:00,2025-02-03 16:00:00,1.0,4.50,"
    "Drinks,4.50,2025-02-05,4.50,Paid",
    "5,Walk-in,,,Kai,Manager,3,Pool,12.00,2025-02-04 10:00:00,2025-02-04 11:00:00,1.0,12.00,,,,,",
]


def export(spark: SparkSession, *extra_lines: str) -> DataFrame:
    lines = [("hall.csv", line) for line in (*LINES[1:], *extra_lines)]
    lines_df = literal_rows(spark, lines, "file_name string, line_text string")
    parsed_df = parse_lines(lines_df, EXPORT_ROWS).select(EXPORT_ROWS.columns)
    return spark.createDataFrame(parsed_df.toArrow())


def hour(offset: float) -> datetime:
    return LOADED_AT + timedelta(hours=offset)


def change(change_id: int, table: str, op: str, **values: Any) -> tuple:
    """Build a change feed row. Both timestamps default to ``change_id`` hours after the load."""
    timestamp = hour(change_id)
    row = {"change_id": change_id, "table_name": f"oltp_{table}", "op": op}
    row |= {"changed_at": timestamp, "received_at": timestamp, **values}
    return tuple(row.get(column) for column in CHANGE_FEED.columns)


def feed(spark: SparkSession, *changes: tuple) -> DataFrame:
    return literal_rows(spark, changes, CHANGE_FEED.schema)


def format_rows(df: DataFrame) -> list[str]:
    """Return rows as sorted comma-separated strings, without ``modifiedon`` and with "-" for null."""
    rows = df.drop("modifiedon").toArrow().to_pylist()
    return sorted(
        ",".join("-" if v is None else str(v) for v in row.values()) for row in rows
    )
