"""Measure how closely functional dependencies between columns hold.

Rows with a null in the determinant are excluded. A null dependent counts as an ordinary value.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from starloom.functions.text import as_text
from starloom.operators.blocks import (
    BYTES,
    BucketAssignment,
    estimate_bucket_count,
    apply_in_buckets,
    deserialise_blocks,
)
from starloom.operators.frames import literal_rows

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Determinant = tuple[str, ...]

# Maximum rows of one determinant value sent to a single task (a few megabytes).
MAX_GROUP_ROWS = 20_000

# Target rows per hash bin, and the minimum bin count. Skew detection counts only these bins,
# not individual determinant values.
_LOT_ROWS, _MIN_LOTS = 1_000, 128
# In-memory size of a numeric value or a string offset.
_CELL_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ScreeningResult:
    """A determinant's row, distinct and largest-group counts, with error lower bounds by dependent."""

    rows: int
    values: int
    largest_group: int
    fewest_errors: dict[str, int]


def measure_dependencies(
    rows: DataFrame, candidates: Mapping[Determinant, Sequence[str]]
) -> DataFrame:
    """Compute exact violation counts for each candidate functional dependency.

    ``key_values`` counts the distinct determinant values among the ``checked_rows``, and
    ``violating_values`` those with multiple dependent values. Removing ``rows_to_fix`` rows would
    make the dependency hold. Rows with a rare determinant value are shuffled once for all
    dependents. Rows with a frequent value are counted per dependent value, which spreads them
    across tasks. Hashes are used only for partitioning; comparisons use the actual values.
    """
    max_aggs = [F.max(name).alias(name) for name in ("agreeing", "groups", "violating")]
    metrics_df = (
        _count_agreement(rows, candidates)
        .groupBy("determinant", "slot", "key")
        .agg(F.sum("rows").alias("rows"), *max_aggs)
        .groupBy("determinant", "slot")
        .agg(
            F.sum("groups").alias("key_values"),
            expr(
                "sum(greatest(violating, CAST(rows > agreeing AS long))) AS violating_values"
            ),
            expr("sum(rows - agreeing) AS rows_to_fix"),
            F.sum("rows").alias("checked_rows"),
        )
    )
    candidate_rows = [
        (determinant_id, slot, ",".join(determinant), dependent)
        for determinant_id, (determinant, dependents) in enumerate(candidates.items())
        for slot, dependent in enumerate(dependents)
    ]
    schema = "determinant long, slot long, columns string, dependent string"
    return (
        literal_rows(rows.sparkSession, candidate_rows, schema)
        .join(metrics_df, ["determinant", "slot"], "left")
        .drop("determinant", "slot")
        .withColumnRenamed("columns", "determinant")
        .fillna(0)
    )


def screen_dependencies(
    rows: DataFrame, determinants: Sequence[Determinant], dependents: Sequence[str]
) -> dict[Determinant, ScreeningResult]:
    """Compute error lower bounds for pruning candidates, using one aggregation per determinant.

    A hash bit splits each dependent's values into two halves. Within a group, the mode lies in one
    half, so the smaller half's row count is a lower bound on the violating rows. Determinant values
    are compared by 64-bit hash. Determinants with no non-null rows are omitted from the result.
    """
    parity_cols = [f"half_{i}" for i in range(len(dependents))]
    count_cols = ["rows", *parity_cols]
    num_buckets = estimate_bucket_count(
        rows.count() * _CELL_BYTES * (1 + len(count_cols))
    )
    input_cols = list(dict.fromkeys(chain(*determinants, dependents)))
    hashed_df = rows.selectExpr(
        *(f"nvl2(`{c}`, xxhash64(`{c}`), NULL) AS `{c}`" for c in input_cols)
    )
    output_cols = ["determinant", "rows", "groups", "largest", *parity_cols]
    counts_schema = pa.schema(
        [("value", pa.int64()), *((name, pa.int32()) for name in count_cols)]
    )

    def assign_buckets(chunk: pa.Table) -> Iterator[BucketAssignment]:
        not_null = {name: chunk[name].is_valid().to_numpy() for name in input_cols}
        hashes = {
            name: chunk[name].fill_null(0).to_numpy().view(np.uint64)
            for name in input_cols
        }
        indicators = [np.ones(len(chunk), np.int8)]
        indicators += [hashes[name].astype(np.int8) & 1 for name in dependents]
        for determinant_id, key in enumerate(determinants):
            key_hashes = reduce(_combine_hashes, map(hashes.get, key)).view(np.int64)
            valid_rows = pa.table(
                [key_hashes, *indicators], counts_schema.names
            ).filter(np.all([*map(not_null.get, key)], 0))
            groups = _sum_by_key(valid_rows, "value").cast(counts_schema)
            yield determinant_id, groups, groups["value"].to_numpy() % num_buckets

    def process_bucket(bucket_key: tuple, blocks: pa.Table) -> pa.Table:
        groups = _sum_by_key(
            pa.table(
                list(deserialise_blocks(blocks, counts_schema.types)),
                counts_schema.names,
            ),
            "value",
        )
        sizes, *odd_counts = (groups[name].to_numpy() for name in count_cols)
        lower_bounds = [
            np.minimum(odd_count, sizes - odd_count).sum() for odd_count in odd_counts
        ]
        metrics = [
            bucket_key[0].as_py(),
            sizes.sum(),
            len(sizes),
            sizes.max(),
            *lower_bounds,
        ]
        return pa.table([[metric] for metric in metrics], output_cols)

    schema = ", ".join(f"{name} long" for name in output_cols)
    metrics_df = (
        apply_in_buckets(
            hashed_df,
            assign_buckets,
            process_bucket,
            schema,
            num_buckets * len(determinants),
        )
        .groupBy("determinant")
        .agg(F.sum("rows"), F.sum("groups"), F.max("largest"), *map(F.sum, parity_cols))
    )
    return {
        determinants[row[0]]: ScreeningResult(
            *row[1:4], dict(zip(dependents, row[4:], strict=True))
        )
        for row in metrics_df.collect()
    }


def _count_agreement(
    rows: DataFrame, candidates: Mapping[Determinant, Sequence[str]]
) -> DataFrame:
    """Count ``rows`` and those ``agreeing`` with the mode, per bucket and dependent ``slot``.

    A frequent determinant value produces a row with its ``key`` in every bucket it spans. A rare
    value falls entirely in one bucket, so each bucket sums its rare ``groups`` under a sentinel
    key that cannot collide with a real value.
    """
    input_cols = list(dict.fromkeys(chain(*candidates, *candidates.values())))
    key_indices = [[input_cols.index(name) for name in key] for key in candidates]
    dependent_indices = [
        [input_cols.index(name) for name in names] for names in candidates.values()
    ]
    row_count, *column_bytes = rows.agg(
        count("*"), *(_estimate_column_bytes(rows.schema[name]) for name in input_cols)
    ).first()
    num_bins = max(row_count // _LOT_ROWS, _MIN_LOTS)
    bin_exprs = [
        _hash_bin([rows.schema[name] for name in key], num_bins) for key in candidates
    ]
    hot_bins = _find_hot_bins(rows, bin_exprs)

    # Each determinant has one grouping per dependent for frequent values, plus one for rare values.
    rare_slot = max(map(len, dependent_indices))
    fields = [rows.schema[name] for name in input_cols]
    encoded_df = rows.select(
        *(
            as_text(field).cast("binary").alias(f"text_{i}")
            for i, field in enumerate(fields)
        ),
        *(
            F.hash(_to_hashable(field)).alias(f"hash_{i}")
            for i, field in enumerate(fields)
        ),
        *(
            bin_expr.alias(f"lot_{determinant_id}")
            for determinant_id, bin_expr in enumerate(bin_exprs)
        ),
    )

    def count_buckets(*column_indices: int) -> int:
        return estimate_bucket_count(sum(column_bytes[i] for i in column_indices))

    def assign_buckets(chunk: pa.Table) -> Iterator[BucketAssignment]:
        cells = pa.table(
            [_encode_cells(chunk[i]) for i in range(len(input_cols))], input_cols
        )
        for determinant_id, (key, dependents) in enumerate(
            zip(key_indices, dependent_indices, strict=True)
        ):
            grouping_offset = determinant_id * (rare_slot + 1)
            bin_ids = chunk[f"lot_{determinant_id}"].to_numpy()
            encoded_keys = _encode_composite_key(*(cells[i] for i in key))
            is_frequent = np.isin(bin_ids, hot_bins.get(determinant_id, []))
            is_rare = (bin_ids >= 0) & ~is_frequent
            rare_rows = (
                cells.select(dependents)
                .add_column(0, "key", encoded_keys)
                .filter(is_rare)
            )
            yield grouping_offset + rare_slot, rare_rows, bin_ids[
                is_rare
            ] % count_buckets(*key, *dependents)

            frequent_indices = np.flatnonzero(is_frequent)
            group_ids = _factorise(encoded_keys.take(frequent_indices))
            for slot, i in enumerate(dependents):
                pairs = group_ids << 32 | _factorise(cells[i].take(frequent_indices))
                _, first_indices, counts = np.unique(
                    pairs, return_index=True, return_counts=True
                )
                first_indices = frequent_indices[first_indices]
                pair_counts = {
                    "key": encoded_keys.take(first_indices),
                    "value": cells[i].take(first_indices),
                    "rows": counts,
                }
                pair_hashes = (
                    bin_ids[first_indices]
                    + chunk[f"hash_{i}"].to_numpy()[first_indices]
                )
                yield grouping_offset + slot, pa.table(
                    pair_counts
                ), pair_hashes % count_buckets(*key, i)

    def process_bucket(bucket_key: tuple, blocks: pa.Table) -> pa.Table:
        determinant_id, slot = divmod(bucket_key[0].as_py(), rare_slot + 1)
        if slot == rare_slot:
            metrics = _aggregate_rare_keys(
                blocks,
                len(dependent_indices[determinant_id]),
                f"-{bucket_key[1]}".encode(),
            )
        else:
            metrics = _aggregate_frequent_keys(blocks, slot)
        return metrics.append_column(
            "determinant", pa.repeat(determinant_id, metrics.num_rows)
        )

    schema = (
        "slot long, key binary, rows long, agreeing long, groups long, violating long"
    )
    num_buckets = sum(
        count_buckets(*key, *dependents)
        for key, dependents in zip(key_indices, dependent_indices)
    )
    return apply_in_buckets(
        encoded_df,
        assign_buckets,
        process_bucket,
        f"{schema}, determinant long",
        num_buckets,
    )


def _aggregate_rare_keys(blocks: pa.Table, width: int, sentinel_key: bytes) -> pa.Table:
    columns = deserialise_blocks(blocks, [BYTES] * (1 + width))
    group_ids = _factorise(next(columns))
    totals = np.zeros((4, width), np.int64)
    for slot, column in enumerate(columns):
        pairs, counts = np.unique(
            group_ids << 32 | _factorise(column), return_counts=True
        )
        _, row_counts, mode_counts = _group_mode_counts(pairs, counts)
        totals[:, slot] = (
            row_counts.sum(),
            mode_counts.sum(),
            len(row_counts),
            (row_counts > mode_counts).sum(),
        )
    metrics = dict(
        zip(("rows", "agreeing", "groups", "violating"), totals, strict=True)
    )
    return pa.table(
        {"slot": np.arange(width), "key": pa.repeat(sentinel_key, width), **metrics}
    )


def _aggregate_frequent_keys(blocks: pa.Table, slot: int) -> pa.Table:
    keys, values, counts = deserialise_blocks(blocks, [BYTES, BYTES, pa.int64()])
    keys = keys.dictionary_encode()
    pairs = pa.table(
        {"pair": _factorise(keys) << 32 | _factorise(values), "rows": counts}
    )
    pairs = _sum_by_key(pairs, "pair").sort_by("pair")
    group_ids, row_counts, mode_counts = _group_mode_counts(
        pairs["pair"].to_numpy(), pairs["rows"].to_numpy()
    )
    return pa.table(
        {
            "slot": np.full_like(row_counts, slot),
            "key": keys.dictionary.take(group_ids).cast(pa.binary()),
            "rows": row_counts,
            "agreeing": mode_counts,
            "groups": np.ones_like(row_counts),
            "violating": np.zeros_like(row_counts),
        }
    )


def _group_mode_counts(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return group IDs, row counts and mode counts for sorted ``group << 32 | value`` pairs."""
    group_ids = pairs >> 32
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    return (
        group_ids[starts],
        np.add.reduceat(counts, starts),
        np.maximum.reduceat(counts, starts),
    )


def _factorise(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _sum_by_key(table: pa.Table, key: str) -> pa.Table:
    value_cols = [name for name in table.column_names if name != key]
    sums = table.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return pa.table(
        {key: sums[key], **{name: sums[f"{name}_sum"] for name in value_cols}}
    )


def _encode_composite_key(
    first: pa.ChunkedArray, *others: pa.ChunkedArray
) -> pa.ChunkedArray:
    """Concatenate columns into one key, length-prefixing all but the last to avoid collisions."""
    if not others:
        return first
    length = pc.binary_length(first).cast(pa.string()).cast(BYTES)
    return pc.binary_join_element_wise(
        length, first, _encode_composite_key(*others), pa.scalar(b":", BYTES)
    )


def _combine_hashes(acc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine two 64-bit hashes into one order-sensitive hash."""
    acc = acc * _HASH_MULTIPLIER
    return (acc ^ (acc >> np.uint64(32))) + hashes


def _hash_bin(key: Sequence[StructField], num_bins: int) -> Column:
    """Return the hash bin of a row's determinant value, or -1 if it contains a null."""
    not_null = expr(" AND ".join(f"`{column.name}` IS NOT NULL" for column in key))
    return when(
        not_null, pmod(xxhash64(*map(_to_hashable, key)), lit(num_bins))
    ).otherwise(-1)


def _find_hot_bins(
    rows: DataFrame, bin_exprs: Sequence[Column]
) -> dict[int, list[int]]:
    """Return the bins that may contain a frequent value, by determinant.

    Each determinant has at most one such bin per ``MAX_GROUP_ROWS`` rows.
    """
    binned_df = rows.select(posexplode(array(*bin_exprs)).alias("determinant", "lot"))
    bin_counts_df = binned_df.filter("lot >= 0").groupBy("determinant", "lot").count()
    hot_bins_df = bin_counts_df.filter(col("count") > MAX_GROUP_ROWS)
    return dict(hot_bins_df.groupBy("determinant").agg(collect_list("lot")).collect())


def _estimate_column_bytes(column: StructField) -> Column:
    """Return an aggregate expression that estimates a column's in-memory size."""
    is_numeric = isinstance(column.dataType, NumericType)
    length = (
        lit(_CELL_BYTES) if is_numeric else zeroifnull(octet_length(as_text(column)))
    )
    return zeroifnull(F.sum(length + _CELL_BYTES))


def _to_hashable(column: StructField) -> Column:
    """Convert a column so that values with equal text hash equally. Numbers need no conversion."""
    return (
        col(column.name)
        if isinstance(column.dataType, NumericType)
        else as_text(column)
    )


def _encode_cells(values: pa.ChunkedArray) -> pa.ChunkedArray:
    """Encode values as non-null bytes, preserving equality. Only null encodes as empty bytes."""
    terminator = pa.scalar(b";", BYTES)
    empty = pa.scalar(b"", BYTES)
    return pc.binary_join_element_wise(values.cast(BYTES), empty, terminator).fill_null(
        empty
    )
