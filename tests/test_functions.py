from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from starloom.functions import times
from starloom.functions.names import tokenise_name, with_one_letter_dropped
from starloom.functions.text import (
    normalise_email,
    normalise_text,
    normalise_phone,
    too_long,
)


def evaluate_cases(frame, cases: dict, expression, data_type: str = "string") -> dict:
    """Map each input in ``cases`` to the expression's result, using ``value`` as the column."""
    results = (
        frame([(case,) for case in cases], f"value {data_type}")
        .select(expression)
        .toArrow()
    )
    return dict(zip(cases, results.column(0).to_pylist(), strict=True))


def test_parse_timestamp_accepts_only_valid_iso_values(frame):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01T00:00:00.5": datetime(1, 1, 1, 0, 0, 0, 500_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [None, "", "2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01\n"]
        ),
        **dict.fromkeys(
            ["2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01 10:00:00Z"]
        ),
    }
    assert evaluate_cases(frame, cases, times.parse_timestamp("value")) == cases


def test_date_key_does_not_round_up_to_next_day(frame):
    cases = {datetime(2025, 1, 30, 23, 59, 59, 999_999): 20250130, None: None}
    assert (
        evaluate_cases(frame, cases, times.date_key("value"), "timestamp_ntz") == cases
    )
    cases = {date(987, 6, 5): 9870605}
    assert evaluate_cases(frame, cases, times.date_key("value"), "date") == cases


def test_wall_clock_arithmetic_ignores_daylight_saving(frame):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    midnight = times.timestamp_literal(datetime(2024, 3, 10))
    df = frame([(dst_gap_time,)], "value timestamp_ntz").select(
        times.hour_start("value"),
        times.second_of_day("value"),
        times.seconds_between(midnight, "value"),
    )
    assert df.first() == (datetime(2024, 3, 10, 2), 9000, Decimal("9000.000001"))


def test_consecutive_months_differ_by_one(frame):
    cases = {202411: -1, 202412: 0, 202501: 1}
    month_diff = times.month_number("value") - times.month_number(lit(202412))
    assert evaluate_cases(frame, cases, month_diff, "int") == cases


def test_normalise_text_only_lowercases_and_trims_trailing_spaces(frame):
    cases = {" ÉVA  ": " éva", "tab\t": "tab\t", "": "", None: None}
    assert evaluate_cases(frame, cases, normalise_text("value")) == cases


def test_length_counts_code_points(frame):
    cases = {"🎱🎱": False, "ab ": True, None: False}
    assert evaluate_cases(frame, cases, too_long({"value": 2})) == cases


def test_placeholder_contact_details_normalise_to_null(frame):
    # The contact details are made up for the test.
    phones = {
        "+1 (555) 010-99": "155501099",
        "000-0000": None,
        "n/a": None,
        "٠١٢٣٤٥٦٧٨": None,
    }
    assert evaluate_cases(frame, phones, normalise_phone("value")) == phones
    emails = {" Ari@Example.com ": "ari@example.com", "  ": None}
    assert evaluate_cases(frame, emails, normalise_email("value")) == emails


def test_tokenise_name_handles_accents_scripts_and_word_order(frame):
    # The names are made up for the test.
    cases = {
        "Lázűvár, Nápör": ["napor", "lazuvar"],
        'Momir "Mo" D\'Mekesa 🎱': ["momir", "dmekesa"],
        "Женя Щукин": ["zhenya", "shchukin"],
        "E\N{COMBINING ACUTE ACCENT}va Groß-Øst": ["eva", "gross", "ost"],
        "王 小明": ["王", "小明"],
        "": [],
        None: None,
    }
    assert evaluate_cases(frame, cases, tokenise_name("value")) == cases


def test_generates_single_letter_deletion_variants(frame):
    cases = {"abc": ["bc", "ac", "ab", "abc"], "": [""]}
    assert evaluate_cases(frame, cases, with_one_letter_dropped("value")) == cases
