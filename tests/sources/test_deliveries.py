"""The CSV lines in these tests are synthetic, and most are intentionally malformed."""

import random
from decimal import Decimal

from starloom.model.table import DOUBLE, ID, MONEY, TEXT, Table
from starloom.sources.deliveries import write_lines_as_csv, parse_lines, read_lines
from tests.compare import collect_sorted_rows

ITEMS = Table("items", {"id": ID, "name": TEXT, "price": MONEY, "hours": DOUBLE})
LINES_SCHEMA = "file_name string, line_text string"


def reference_split_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into fields character by character. Return None for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            state = "start"
            fields.append("")
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            state = "plain"
            fields[-1] += character
    return None if state == "quoted" else fields


def test_malformed_lines_get_expected_reject_reasons(frame):
    expected_reasons = {
        '1,"a\nb",1,1': "line_break",
        '1,"a,1,1': "broken_quoting",
        '1,a"b,1,1': "broken_quoting",
        '1,"a" ,1,1': "broken_quoting",
        "1,a,b,1,1": "field_count",
        "1.0,a,1,1": "invalid_number",
        "1,a,1e3,1": "invalid_number",
        "1,a, 1,1": "invalid_number",
        "9223372036854775808,a,1,1": "number_overflow",
        "1,a,99999999.995,1": "number_overflow",
        "1,a,1," + "9" * 400: "number_overflow",
    }
    parsed = parse_lines(
        frame([("f", line) for line in expected_reasons], LINES_SCHEMA), ITEMS
    )
    assert dict(collect_sorted_rows(parsed, "line_text", "reason")) == expected_reasons


def test_valid_records_are_cast_to_schema_and_otherwise_unchanged(frame):
    long_name = 'a"' * 50_000
    lines = [
        None,
        "",
        "id,name,price,hours",
        '"-007"," a,""b""\\ ",-1.005,0.1',
        '"",,"",',
        '2,"{}",,'.format(long_name.replace('"', '""')),
    ]
    parsed = parse_lines(frame([("f", line) for line in lines], LINES_SCHEMA), ITEMS)
    assert collect_sorted_rows(
        parsed.filter("NOT skipped"), *ITEMS.columns, "reason"
    ) == [
        (None, None, None, None, None),
        (-7, ' a,"b"\\ ', Decimal("-1.01"), 0.1, None),
        (2, long_name, None, None, None),
    ]


def test_parse_lines_matches_reference_parser_on_random_input(frame):
    rng = random.Random(0)
    alphabet = ['"', '"', '""', *",,,", '",', ',"', *"a0 \\#\t\x00\uffff\x85'🎱"]
    lines = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(60_000)}
    text_table = Table("texts", dict.fromkeys("xyz", TEXT))
    parsed = parse_lines(
        frame([(line, line) for line in lines], LINES_SCHEMA), text_table
    )
    expected = [
        (line, *(field or None for field in fields))
        for line in sorted(lines)
        if len(fields := reference_split_csv_line(line) or []) == 3
    ]
    assert len(expected) > 500
    assert (
        collect_sorted_rows(parsed.filter("reason IS NULL"), "file_name", *"xyz")
        == expected
    )


def test_lines_round_trip_through_csv_files(spark, frame, tmp_path):
    lines = [
        ("a.csv", "\N{BYTE ORDER MARK}first"),
        ("a.csv", "two\nlines"),
        ("a.csv", ' "plain" '),
        ("001.csv", ""),
        ("", "nameless"),
        ("../é b.csv", "odd name"),
    ]
    numbered_lines = frame(
        [(line_id, *line) for line_id, line in enumerate(lines)],
        f"line_id long, {LINES_SCHEMA}",
    )
    write_lines_as_csv(numbered_lines, str(tmp_path / "landed"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "landed"))) == sorted(
        lines
    )


def test_read_lines_preserves_external_file_names(spark, tmp_path):
    (tmp_path / "may 1+2.csv").write_bytes("\N{BYTE ORDER MARK}id\r\n1\r\n".encode())
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("may 1+2.csv", "1"),
        ("may 1+2.csv", "id"),
    ]
