"""Load CSV files into the staging table and build the downstream layers."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import to_iso_timestamp_string
from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_ROWS, TIME_COLUMNS
from starloom.model.table import Table
from starloom.model.warehouse import WAREHOUSE_TABLES
from starloom.operators.verification import validate_key_constraints
from starloom.plans.normalise.job import draft_tables
from starloom.plans.warehouse.load import draft_load
from starloom.plans.warehouse.sync import sync
from starloom.runtime.scratch import scratch_scope
from starloom.sources.deliveries import fingerprint_folder, parse_lines, read_lines
from starloom.sources.layouts import read_by_header
from starloom.sources.store import Draft, Store, Version


def import_deliveries(
    folder: str, store: Store, date_formats: Sequence[str] = ()
) -> Version:
    """Overwrite the staging table with the records in ``folder`` and quarantine invalid lines.

    Files hold one record per line, in the staging table's column order. If ``date_formats`` is
    given, layouts may vary: columns are resolved from each file's header, and timestamps in any of
    those formats are converted to ISO strings.
    """
    return _draft_import(folder, store, date_formats).publish()


def append_parsed_lines(parsed_lines: DataFrame, draft: Draft) -> None:
    """Append accepted lines to the staging table and rejected lines to its quarantine table."""
    _append_to_staging(parsed_lines.filter("NOT skipped").drop("skipped"), draft)


def build_from_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    date_formats: Sequence[str] = (),
) -> Version:
    """Run the import, normalise, load and sync steps, and return the warehouse version.

    The layers are the stores ``staging``, ``normalised`` and ``warehouse`` in ``output_folder``.
    Each records its lineage, so restarting an interrupted run with the same arguments and
    unchanged files skips the completed layers. See ``import_deliveries`` for ``date_formats``.
    """
    staging, normalised, warehouse = (
        Store(spark, f"{output_folder}/{layer}")
        for layer in ("staging", "normalised", "warehouse")
    )
    lineage = {
        "folder": input_folder,
        "files": fingerprint_folder(spark, input_folder),
        "date_formats": list(date_formats),
        "run_time": str(run_time),
    }
    with scratch_scope(spark):
        staging_version = _build_layer_if_stale(
            staging,
            lineage,
            (),
            lambda: _draft_import(input_folder, staging, date_formats),
        )
        normalised_version = _build_layer_if_stale(
            normalised,
            {**lineage, "staging_version": staging_version.number},
            OPERATIONAL_TABLES,
            lambda: draft_tables(
                staging_version[EXPORT_ROWS.name], normalised, run_time
            ),
        )
        warehouse_version = _build_layer_if_stale(
            warehouse,
            {**lineage, "normalised_version": normalised_version.state["built_as"]},
            WAREHOUSE_TABLES,
            lambda: draft_load(normalised_version, warehouse),
        )
        if warehouse_version.number > warehouse_version.state["built_as"]:
            return warehouse_version
        return sync(normalised_version, warehouse).require_published()


def _draft_import(folder: str, store: Store, date_formats: Sequence[str]) -> Draft:
    draft = store.blank_draft()
    if date_formats:
        timestamps = {
            name: to_iso_timestamp_string(name, date_formats) for name in TIME_COLUMNS
        }
        _append_to_staging(
            read_by_header(store.spark, folder, EXPORT_ROWS).withColumns(timestamps),
            draft,
        )
    else:
        append_parsed_lines(
            parse_lines(read_lines(store.spark, folder), EXPORT_ROWS), draft
        )
    return draft


def _append_to_staging(records: DataFrame, draft: Draft) -> None:
    quarantine_columns = ["file_name", "line_text", "reason"]
    draft.append_screened(
        EXPORT_ROWS.name, records, EXPORT_ROWS.columns, quarantine_columns
    )


def _build_layer_if_stale(
    store: Store,
    lineage: dict[str, Any],
    tables: Sequence[Table],
    build: Callable[[], Draft],
) -> Version:
    """Build, validate and publish a layer, unless its current version has the same ``lineage``."""
    current = store.current()
    if current.state.get("built_from") == lineage:
        return current
    draft = build()
    validate_key_constraints(draft, tables)
    draft.state.update(built_from=lineage, built_as=draft.number)
    return draft.publish()
