"""Assign consecutive, deterministic row numbers across a whole table.

An unpartitioned window sorts the table in a single task. This module range-partitions it instead,
and numbers each row by its position in its range plus the row count of all preceding ranges.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from starloom.functions.columns import ColumnOrName
from starloom.runtime.scratch import materialise_with_metrics

# monotonically_increasing_id() puts the row index in this many low bits and the partition id above.
_ROW_BITS = 33

# Minimum row count for a key range to justify its own task and output file.
MIN_RANGE_ROWS = 20_000
# Approximate number of keys sampled per range to choose the bounds, as in Spark's own range sort.
SAMPLES_PER_RANGE = 100


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add a row number as ``output_col``, starting at ``after + 1`` in the given order.

    Numbering is deterministic if the order has no ties. Range bounds are sampled, so the sorted
    rows are materialised before counting to keep the numbers stable if a task is recomputed. Only
    one count per range is collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    range_id = shiftright("_place", _ROW_BITS).cast("int")
    indexed_df = sorted_df.withColumn("_place", monotonically_increasing_id())
    indexed_df, metrics = materialise_with_metrics(
        indexed_df, last_range=F.max(range_id)
    )
    offset = _range_offset(indexed_df, range_id, metrics["last_range"] or 0)
    position_in_range = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(
        output_col, offset + position_in_range + (after + 1)
    ).drop("_place")


def number_by_key(
    rows: DataFrame, key: str, output_col: str, expected_keys_df: DataFrame
) -> DataFrame:
    """Number rows from 1 by an integer ``key``, like ``number_rows`` but without materialising.

    Range bounds are sampled from the single-column ``expected_keys_df``, such as a join's input
    ids. It affects only task balance, never the numbering. A row's range depends only on its key,
    so numbers are stable if a task is recomputed. ``rows`` must yield the same keys when evaluated
    twice: once to count rows per range, with the other columns pruned, and once for the result.
    """
    bounds = _compute_range_bounds(expected_keys_df)
    ranged_df = rows.withColumn("_range", _find_range_index(col(key), bounds))
    offset = _range_offset(ranged_df, col("_range"), len(bounds))
    position_in_range = row_number().over(Window.partitionBy("_range").orderBy(key))
    partitioned_df = (
        ranged_df.repartitionById(len(bounds) + 1, "_range") if bounds else ranged_df
    )
    return partitioned_df.withColumn(output_col, offset + position_in_range).drop(
        "_range"
    )


def rank_keys(
    rows: DataFrame,
    key: str,
    output_col: str,
    order: Column | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per ``key``, with its dense rank as ``output_col`` and any given aggregates.

    Keys are ranked by value, or by ``order``, an expression on the key.
    """
    agg_exprs = [aggregate.alias(alias) for alias, aggregate in aggregates.items()]
    keys_df = (
        rows.groupBy(key).agg(*agg_exprs) if agg_exprs else rows.select(key).distinct()
    )
    return number_rows(keys_df, [key if order is None else order], output_col)


def _range_offset(rows: DataFrame, range_id: Column, max_range_id: int) -> Column:
    """Return each row's offset: the total row count of all preceding ranges."""
    range_sizes = dict(rows.groupBy(range_id).count().collect()) if max_range_id else {}
    offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(max_range_id)), initial=0
    )
    return _long_array_literal(offsets)[range_id]


def _compute_range_bounds(keys_df: DataFrame) -> list[int]:
    """Return ascending bounds for evenly sized key ranges, at most one range per shuffle partition.

    Small ranges are merged if the session has adaptive partition coalescing enabled.
    """
    key_count = keys_df.count()
    get_conf = keys_df.sparkSession.conf.get
    coalesce_enabled = (
        get_conf("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true"
    )
    max_ranges = key_count // MIN_RANGE_ROWS if coalesce_enabled else key_count
    num_ranges = min(int(get_conf("spark.sql.shuffle.partitions")), max_ranges)
    if num_ranges < 2:
        return []
    sample_df = keys_df.sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / key_count), seed=0
    ).dropna()
    sample = sorted(key for (key,) in sample_df.collect())
    return sorted(
        {sample[i * len(sample) // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _find_range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending bounds that are <= ``key`` by binary search. Null keys map to range 0."""
    bounds_array = _long_array_literal(bounds)

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]
    return F.aggregate(lit(steps), lit(0), advance)


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )
