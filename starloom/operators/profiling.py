"""Profile a DataFrame without a table definition. Each operator scans the input once."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    length,
    posexplode,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType

from starloom.functions.text import as_text
from starloom.operators.frames import literal_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null count, exact distinct count, top value frequency and string stats per column."""
    value, count = col("value"), col("count")
    unpivoted_df = df.select(
        posexplode(array(*map(as_text, df.schema))).alias("column", "value")
    )
    stats_df = (
        unpivoted_df.groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), count)).alias("top_value_rows"),
            F.sum(when(value == "", count)).alias("empty_rows"),
            F.max(length(value)).alias("max_length"),
        )
    )
    columns_df = literal_rows(
        df.sparkSession,
        [
            (i, c.name, isinstance(c.dataType, StringType))
            for i, c in enumerate(df.schema)
        ],
        "column int, column_name string, is_text boolean",
    )
    count_cols = ["null_rows", "distinct_values", "top_value_rows"]
    return (
        columns_df.join(stats_df, "column", "left")
        .fillna(0, [*count_cols, "empty_rows"])
        .select(
            "column_name",
            *count_cols,
            *(
                when(col("is_text"), col(n)).alias(n)
                for n in ("empty_rows", "max_length")
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Use sketches to find non-null values with a relative frequency of about ``support`` or more.

    Values at or above ``support`` are always reported, and values below half of it never are.
    ``estimated_rows`` is off by less than ``support / 4`` of the rows. Only sketches are shuffled.
    """
    # The error of a frequent-items sketch is less than 3.5 / sketch_size of the row count.
    sketch_size = math.ceil(15 / support)
    top_k = math.ceil(2 / support)
    unpivoted_df = df.select(
        *(as_text(df.schema[name]).alias(name) for name in columns)
    ).unpivot([], list(columns), "column_name", "key_value")
    # Merge sketches in shards of 1,024 tasks first, so that no single task receives all of them.
    sharded_df = unpivoted_df.withColumn("shard", shiftright(spark_partition_id(), 10))
    sketches_df = sharded_df.groupBy("column_name", "shard").agg(
        expr(f"approx_top_k_accumulate(key_value, {sketch_size}) AS sketch"),
        F.count("*").alias("rows"),
    )
    return (
        sketches_df.groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("rows").alias("rows"),
        )
        .selectExpr(
            "column_name", "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(isnotnull("item") & (col("count") >= 0.75 * support * col("rows")))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )
