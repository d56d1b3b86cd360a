import csv
import re
from pathlib import Path

import pytest

from starloom.plans.ingest import job
from starloom.plans.warehouse.mart import session_summary
from starloom.sources.store import Store, quarantine_of
from tests import hall
from tests.compare import collect_sorted_rows


@pytest.fixture
def deliveries(tmp_path) -> str:
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    (input_dir / "january.csv").write_text("\n".join(hall.LINES[:5]))
    # The last line is deliberately malformed so that it is rejected.
    (input_dir / "february.csv").write_text(
        "\n".join([hall.LINES[0], *hall.LINES[5:], "6,cut off"])
    )
    return str(input_dir)


def test_import_overwrites_previous_import_and_quarantines_malformed_lines(
    store, deliveries
):
    job.import_deliveries(deliveries, store)
    staging = job.import_deliveries(deliveries, store)
    assert staging["export_rows"].count() == len(hall.LINES) - 1
    rejected_df = staging[quarantine_of("export_rows")]
    assert collect_sorted_rows(rejected_df) == [
        ("february.csv", "6,cut off", "field_count")
    ]


def test_interrupted_build_resumes_after_completed_layers(
    spark, deliveries, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    def build():
        return job.build_from_csv(spark, deliveries, str(tmp_path), hall.LOADED_AT)

    def get_layer_versions() -> list[int]:
        layers = ("staging", "normalised", "warehouse")
        return [
            Store(spark, str(tmp_path / layer)).current().number for layer in layers
        ]

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(job, "draft_load", raise_connection_error)
        build()
    assert get_layer_versions() == [1, 1, 0]

    assert hall.format_rows(session_summary(build())) == [
        "1,1,bo@example.com,Kai,1,Pool,20250130,20250130,27.50,1,27.50,2,7.50",
        "2,2,ari@example.com,Lee,2,Snooker,20250131,20250201,22.50,2,22.50,0,0.00",
        "3,3,bo@example.com,Lee,1,Pool,20250202,-,-,0,0.00,0,0.00",
    ]
    build()
    assert get_layer_versions() == [1, 1, 2]

    january_csv = Path(deliveries, "january.csv")
    january_csv.write_text(january_csv.read_text().replace("27.50", "97.50"))
    assert hall.format_rows(build()["fact_session"].select("amount_billed")) == [
        "-",
        "22.50",
        "97.50",
    ]


def test_import_handles_reordered_columns_and_non_iso_dates(spark, store, tmp_path):
    day_first = [
        re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\3.\2.\1", line) for line in hall.LINES
    ]
    without_seconds = [line.replace(":00,", ",") for line in day_first]
    (tmp_path / "in").mkdir()
    with (tmp_path / "in" / "reversed.csv").open("w", newline="") as file:
        csv.writer(file).writerows(row[::-1] for row in csv.reader(without_seconds))
    staging = job.import_deliveries(
        str(tmp_path / "in"), store, ["MM/dd/yyyy", "dd.MM.yyyy"]
    )
    assert collect_sorted_rows(staging["export_rows"]) == collect_sorted_rows(
        hall.export(spark)
    )
