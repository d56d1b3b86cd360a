"""Sharding with Hilbert clustering on multiple metadata columns, using only built-in functions.

Each column is quantised into equal-frequency cells. Rows are sorted along a Hilbert curve through
those cells and split into contiguous ranges. Each range has a small bounding box, so a reader that
filters on any of the columns can skip most files using min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    expr,
    getbit,
    grouping,
    lit,
    sequence,
    struct,
    when,
)

from starloom.llm.columns import let, unused_column_names
from starloom.llm.shuffles import checkpoint
from starloom.operators.numbering import number_rows
from starloom.operators.ordered import running_sum, split_into_ranges

MAX_DIMENSIONS = 5


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within the shard.

    Shard row counts differ by at most one, even if skew puts a third of the rows in one cell: those
    rows are ordered by the tie-breaker columns ``ties`` and split like any others. Rows that still
    tie, such as duplicates, get adjacent slots. Nulls sort first in every column. With fewer rows
    than shards, some shards are empty. Each dimension gets ``2 ** bits`` cells.
    """
    if (
        num_shards < 1
        or not 0 < len(dimensions) <= MAX_DIMENSIONS
        or not 0 < bits <= 12
    ):
        raise ValueError(
            f"needs a shard, 1 to {MAX_DIMENSIONS} dimensions and 1 to 12 bits"
        )
    row_count = df.count()
    cell_bounds = _compute_cell_bounds(df, dimensions, bits, row_count)
    cells = [
        _find_cell_index(col(name), bounds, bits)
        for name, bounds in zip(dimensions, cell_bounds)
    ]
    # Alias the input columns by position to avoid collisions with number_rows' temporary columns.
    indexed_df = df.withColumn("curve_index", hilbert_index(cells, bits))
    aliases = {name: f"column_{i}" for i, name in enumerate(indexed_df.columns)}
    sort_keys = [aliases[name] for name in ("curve_index", *ties)]
    (row_number_col,) = unused_column_names(indexed_df, "place")
    numbered_df = number_rows(
        indexed_df.toDF(*aliases.values()), sort_keys, "place", after=-1
    )
    shard = expr(f"({row_number_col} * {num_shards}) div {max(row_count, 1)}")
    shard_start = call_function(
        "div", shard * row_count + num_shards - 1, lit(num_shards)
    )
    shard_cols = {"shard": shard.cast("int"), "slot": col(row_number_col) - shard_start}
    return (
        numbered_df.toDF(*aliases, row_number_col)
        .withColumns(shard_cols)
        .drop(row_number_col)
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``rows`` count and per-dimension ``min`` and ``max`` for file pruning."""
    bounds = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write to a new ``path``, partitioned by shard. Each file holds a contiguous curve range."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point on a grid with ``2 ** bits`` cells per axis."""
    num_corners = 1 << len(cells)
    state_table = expr(
        f"array({', '.join(map(str, _build_hilbert_state_table(len(cells))))})"
    )

    def encode_point(point: Column) -> Column:
        def advance_state(state: Column, level: Column) -> Column:
            corner = sum(
                getbit(point[axis], level).cast("int") * (1 << axis)
                for axis in range(len(cells))
            )
            transition = state_table[state["row"] + corner]
            step = transition % num_corners
            return _hilbert_state(
                state["index"] * num_corners + step, transition - step
            )

        initial = _hilbert_state(lit(0).cast("long"), lit(0))
        return aggregate(sequence(lit(bits - 1), lit(0)), initial, advance_state)[
            "index"
        ]

    return let(array(*cells), encode_point)


def _hilbert_state(index: Column, row_offset: Column) -> Column:
    return struct(index.alias("index"), row_offset.alias("row"))


def _build_hilbert_state_table(num_axes: int) -> list[int]:
    """Build the state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state is the curve's entry corner and exit axis for a cube. Each state's row has one value per
    sub-cube: the step at which that sub-cube is visited, plus the row offset of the next state.
    """
    num_corners = 1 << num_axes

    def to_gray_code(step: int) -> int:
        return step ^ step >> 1

    def rotate_left(value: int, shift: int) -> int:
        return (value << shift | value >> num_axes - shift) % num_corners

    table = [0] * (num_corners * num_axes * num_corners)
    for entry in range(num_corners):
        for axis in range(num_axes):
            for step in range(num_corners):
                odd_step = (step - 1) | 1
                direction = (odd_step ^ odd_step + 1).bit_length() - 1 if step else 0
                next_entry = entry ^ rotate_left(
                    to_gray_code(odd_step - 1) if step else 0, axis + 1
                )
                next_row = (
                    next_entry * num_axes + (axis + direction + 1) % num_axes
                ) * num_corners
                corner = entry ^ rotate_left(to_gray_code(step), axis + 1)
                table[(entry * num_axes + axis) * num_corners + corner] = (
                    next_row + step
                )
    return table


def _compute_cell_bounds(
    df: DataFrame, dimensions: Sequence[str], bits: int, row_count: int
) -> list[Column]:
    """Return an array of lower bounds per dimension: the minimum value in each cell or a later one.

    A value's cell is determined by the exact rank of its middle row. One row per cell is collected
    to the driver.
    """
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    values_df = df.select(*dimensions).toDF(*value_cols)
    axis = sum((1 - grouping(name)) * i for i, name in enumerate(value_cols))
    grouped = values_df.groupingSets([[name] for name in value_cols], *value_cols)
    counts_df = checkpoint(grouped.agg(axis.alias("axis"), count("*").alias("n")))
    ranges = split_into_ranges(counts_df, ["axis"], value_cols)
    cumulative_df = running_sum(ranges, ["axis"], value_cols, col("n"), "reached")
    cell = expr(f"((2 * reached - n) * {1 << bits}) div {2 * max(row_count, 1)}")
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    cell_rows = (
        cumulative_df.groupBy("axis", cell.alias("cell")).agg(*min_exprs).collect()
    )

    cell_bounds = [[None] * (1 << bits) for _ in value_cols]
    for row in sorted(cell_rows, key=lambda row: -row.cell):
        if (value := row[value_cols[row.axis]]) is not None:
            cell_bounds[row.axis][: row.cell + 1] = [value] * (row.cell + 1)
    dtypes = [field.dataType.simpleString() for field in values_df.schema]
    return [
        lit(bounds).cast(f"array<{dtype}>")
        for bounds, dtype in zip(cell_bounds, dtypes)
    ]


def _find_cell_index(value: Column, lower_bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``."""

    def advance(cell: Column, step: Column) -> Column:
        return when(lower_bounds[cell + step] <= value, cell + step).otherwise(cell)

    return aggregate(lit([1 << bit for bit in reversed(range(bits))]), lit(0), advance)
