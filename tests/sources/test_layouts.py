"""The records in these tests are synthetic, and some are intentionally malformed."""

from starloom.model.table import ID, TEXT, Table
from starloom.sources.layouts import read_by_header
from tests.compare import collect_sorted_rows

PEOPLE = Table("people", {"id": ID, "name": TEXT})


def test_maps_columns_by_header_and_rejects_invalid_files(spark, tmp_path):
    files = {
        "plain.csv": 'id,name\n1," two\nlines, ""quoted"" "\n2,""\nx,bad number\n3\n4,a,b\n',
        "odd [1] 50%.csv": '\N{BYTE ORDER MARK}"NAME",note,Id\r\nAri,dropped,5\r\n',
        "lacking.csv": "id,title\n6,Dr\n",
        "repeating.csv": "id,name,NAME\n7,a,b\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    records = read_by_header(spark, str(tmp_path), PEOPLE)
    valid_rows = collect_sorted_rows(
        records.filter("reason IS NULL"), "id", "name", "line_text"
    )
    assert valid_rows == [
        (1, ' two\nlines, "quoted" ', None),
        (2, None, None),
        (5, "Ari", None),
    ]
    assert collect_sorted_rows(
        records.filter("reason IS NOT NULL"), "file_name", "line_text", "reason"
    ) == [
        ("lacking.csv", "id,title", "missing_column"),
        ("plain.csv", "3", "field_count"),
        ("plain.csv", "4,a,b", "field_count"),
        ("plain.csv", "x,bad number", "invalid_number"),
        ("repeating.csv", "id,name,NAME", "repeated_column"),
    ]
