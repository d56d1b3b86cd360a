"""Control totals: per-table row counts and sums used to reconcile two loads."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.functions.money import TOTAL_TYPE
from starloom.model.table import MONEY, Table
from starloom.operators.frames import literal_rows, union_all


def row_control_metrics(
    df: DataFrame, table: Table, key_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return each row's contribution to ``row_count``, ``key_sum`` and ``money_sum``."""
    money_cols = [
        name for name, data_type in table.fields.items() if data_type == MONEY
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "1L AS row_count",
        f"{_row_sum(key_cols, 'decimal(38,0)')} AS key_sum",
        f"{_row_sum(money_cols, MONEY.simpleString())} AS money_sum",
        *extra_cols,
    )


def control_totals(df: DataFrame, table: Table, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of ``row_control_metrics`` totals. Column sums are several times faster."""
    money_cols = [
        name for name, data_type in table.fields.items() if data_type == MONEY
    ]
    key_sums = [f"sum(CAST({name} AS decimal(20,0)))" for name in key_cols]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"{_row_sum(key_sums, 'decimal(38,0)')} AS key_sum",
        f"{_row_sum([f'sum({name})' for name in money_cols], 'decimal(20,2)')} AS money_sum",
    )


def totals_by_table(
    metric_dfs: Sequence[DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Sum all columns of ``metric_dfs`` by ``table_name``, with zeros for empty tables."""
    table_names = [(table.name,) for table in tables]
    combined_df = union_all(
        [
            *metric_dfs,
            literal_rows(metric_dfs[0].sparkSession, table_names, "table_name string"),
        ]
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in combined_df.columns[1:]
    ]
    totals_df = combined_df.groupBy("table_name").agg(*sum_exprs)
    return totals_df.withColumn("money_sum", col("money_sum").cast(TOTAL_TYPE))


def _row_sum(columns: Sequence[str], data_type: str) -> str:
    return " + ".join(
        f"CAST(coalesce({name}, 0) AS {data_type})" for name in columns or ["0"]
    )
