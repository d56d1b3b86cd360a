import pytest

from starloom.cli import main
from starloom.sources.store import Store
from tests import hall
from tests.compare import collect_sorted_rows
from tests.hall import change


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    export_dir, feed_dir, tables_dir, warehouse_dir = (
        str(tmp_path / name) for name in "eftw"
    )
    hall.export(spark).write.parquet(export_dir)
    hall.feed(
        spark,
        change(1, "sessions", "U", sessionid=2, customerid=2, tablenumber=2, staffid=2),
        change(2, "customers", "D", customerid=1),
    ).write.parquet(feed_dir)

    assert main(["normalise", export_dir, tables_dir, "--run-time", "2025-03-01"]) == 0
    assert main(["load", tables_dir, warehouse_dir]) == 0
    assert main(["track", tables_dir, feed_dir, tables_dir]) == 0
    assert main(["sync", tables_dir, warehouse_dir]) == 1
    assert "foreign key fact_session(customer_key)" in capsys.readouterr().err
    assert main(["sync", tables_dir, warehouse_dir, "--restate"]) == 0
    assert main(["status", warehouse_dir]) == 0
    assert "dim_customer: 2 rows" in capsys.readouterr().out
    assert Store(spark, warehouse_dir).current().number == 2


def test_rejected_strict_load_exits_with_error(spark, tmp_path):
    export_dir, tables_dir, violations_dir = (str(tmp_path / name) for name in "etf")
    hall.export(spark, ",,,,Kai,Second role" + "," * 12).write.parquet(export_dir)
    with pytest.raises(SystemExit, match="nothing was published"):
        main(["normalise", export_dir, tables_dir, "--strict", violations_dir])
    assert Store(spark, tables_dir).current().number == 0
    assert Store(spark, violations_dir).current().row_count("staff") == 2


def test_reports_missing_input_folder(spark, tmp_path, capsys):
    assert main(["build", str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    assert "there is no folder" in capsys.readouterr().err


def test_lists_and_runs_builtin_queries(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "load_dim_staff" in capsys.readouterr().out
    output_dir = str(tmp_path / "staff")
    assert main(["run", "load_dim_staff", f"{data_root}/sf0.001", output_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir), "staff_key")[0] == (1,)
    with pytest.raises(SystemExit, match="no query"):
        main(["run", "no_such_query", data_root, output_dir])


def test_published_query_tables_persist_after_command_exits(spark, data_root, tmp_path):
    output_dir = str(tmp_path / "subset")
    assert (
        main(["run", "sample_consistent_subset", f"{data_root}/sf0.001", output_dir])
        == 0
    )
    (store_dir,) = (tmp_path / "subset_stores").iterdir()
    tables = Store(spark, str(store_dir)).current()
    assert [tables[name].count() > 0 for name in tables] == [True] * 8


def test_strict_tracking_rejects_delete_of_referenced_customer(
    spark, hall_tables, tmp_path, capsys
):
    feed_dir = str(tmp_path / "feed")
    tables_dir = str(tmp_path / "tables")
    hall.feed(spark, change(1, "customers", "D", customerid=1)).write.parquet(feed_dir)
    assert (
        main(["track", hall_tables.store.root, feed_dir, tables_dir, "--strict"]) == 0
    )
    assert "has_children" in capsys.readouterr().out
    assert Store(spark, tables_dir).current().row_count("customers") == 3
