"""Ordered window functions that scale to large or skewed groups.

``split_into_ranges`` range-partitions the rows by the group and order columns, so that a skewed
group is spread over many tasks. The other functions evaluate a window within each range and combine
it with one carry-over value from the other ranges. Only a group that crosses a range boundary
needs this value, so the carry-over table has at most one row per range and is safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from starloom.operators.groups import join_groups
from starloom.runtime.scratch import materialise

RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def split_into_ranges(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``group`` and ``order``, adding a non-decreasing ``RANGE_COLUMN`` id."""
    partitioned_df = df.repartitionByRange(*group, *order)
    return materialise(partitioned_df.withColumn(RANGE_COLUMN, spark_partition_id()))


def running_sum(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of a non-null ``value`` per group, including the current row."""
    df = _join_partition_offsets(
        ranged_df,
        group,
        F.sum(value),
        lambda sums: F.sum(sums).over(_preceding_partitions_window(group)),
    )
    local_sum = F.sum(value).over(_running_window(group, order))
    return df.withColumn(name, local_sum + coalesce(_CARRY_COLUMN, lit(0))).drop(
        _CARRY_COLUMN
    )


def running_max(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per group, including the current row. Ignores nulls."""
    df = _join_partition_offsets(
        ranged_df,
        group,
        F.max(value),
        lambda maxima: F.max(maxima).over(_preceding_partitions_window(group)),
    )
    local_max = F.max(value).over(_running_window(group, order))
    return df.withColumn(name, greatest(local_max, _CARRY_COLUMN)).drop(_CARRY_COLUMN)


def with_preceding_max(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per group, excluding the current row. Ignores nulls."""
    df = _join_partition_offsets(
        ranged_df,
        group,
        F.max(value),
        lambda maxima: F.max(maxima).over(_preceding_partitions_window(group)),
    )
    local_max = F.max(value).over(
        _partition_window(group, order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(name, greatest(local_max, _CARRY_COLUMN)).drop(_CARRY_COLUMN)


def rank_within(
    df: DataFrame, group: Sequence[str], sort_key: Column, name: str
) -> DataFrame:
    """Add each row's rank in its group by ascending ``sort_key``, as SQL ``RANK`` does.

    Ties share a rank and are aggregated first, so a heavily skewed value reduces to a single row.
    """
    df = df.withColumn("_by", sort_key)
    counts_df = split_into_ranges(df.groupBy(*group, "_by").count(), group, ["_by"])
    cumulative_df = running_sum(counts_df, group, ["_by"], col("count"), name)
    ranks_df = cumulative_df.select(
        *group, "_by", (col(name) - col("count") + 1).alias(name)
    )
    return join_groups(df, ranks_df, [*group, "_by"]).drop("_by")


def previous_value(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``value`` from the previous row in the group (lag), or null for the first row."""
    return _neighbour(ranged_df, group, order, value, name, lag, max_by)


def next_value(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``value`` from the next row in the group (lead), or null for the last row."""
    return _neighbour(ranged_df, group, order, value, name, lead, min_by)


def _neighbour(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    shift_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Wrap in a struct to distinguish an adjacent row with a null value from a missing row.
    value_struct = struct(value.alias("value"))
    boundary_value = boundary_fn(value_struct, struct(*order))
    df = _join_partition_offsets(
        ranged_df,
        group,
        boundary_value,
        lambda values: shift_fn(values).over(_cross_partition_window(group)),
    )
    neighbour = coalesce(
        shift_fn(value_struct).over(_partition_window(group, order)), _CARRY_COLUMN
    )
    return df.withColumn(name, neighbour["value"]).drop(_CARRY_COLUMN)


def _join_partition_offsets(
    ranged_df: DataFrame,
    group: Sequence[str],
    agg_expr: Column,
    carry_fn: Callable[[Column], Column],
) -> DataFrame:
    join_keys = [*group, RANGE_COLUMN]
    summary_df = ranged_df.groupBy(*join_keys).agg(agg_expr.alias("_summary"))
    carry_df = summary_df.select(
        *join_keys, carry_fn(col("_summary")).alias(_CARRY_COLUMN)
    )
    return join_groups(
        ranged_df,
        broadcast(carry_df.filter(isnotnull(_CARRY_COLUMN))),
        join_keys,
        "left",
    )


def _partition_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group, RANGE_COLUMN).orderBy(*order)


def _running_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return _partition_window(group, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _cross_partition_window(group: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group).orderBy(RANGE_COLUMN)


def _preceding_partitions_window(group: Sequence[str]) -> WindowSpec:
    return _cross_partition_window(group).rowsBetween(Window.unboundedPreceding, -1)
