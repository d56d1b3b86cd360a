"""Prune table scans to the ranges that can contain a given set of integer keys.

A join alone scans the whole table. A key range predicate is pushed down to Parquet, which skips the
files, row groups and pages outside the ranges. This helps when a table is roughly sorted by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright

from starloom.functions.columns import any_of
from starloom.operators.groups import join_groups
from starloom.runtime.scratch import materialise_with_metrics

MAX_RANGES = 32
# Once average key spacing reaches _SPARSE_DISTANCE, find gaps using about 2 ** 12 equal buckets.
_BUCKET_BITS = 12
_SPARSE_DISTANCE = 64

Ranges = Sequence[tuple[int, int]]


def within(column: str, ranges: Ranges) -> Column:
    """Build a predicate that is true when the column is in any of the inclusive ranges."""
    predicates = [f"`{column}` BETWEEN {low}L AND {high}L" for low, high in ranges]
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class KeySet:
    """Materialised distinct ``keys``, and a few ``ranges`` that cover their first column."""

    keys: DataFrame
    ranges: Ranges

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeySet:
        first_col = keys_df.columns[0]
        distinct_df, metrics = materialise_with_metrics(
            keys_df.dropna().distinct(),
            size=count("*"),
            low=F.min(first_col),
            high=F.max(first_col),
        )
        if not metrics["size"]:
            return cls(distinct_df, [])
        key_span = metrics["high"] - metrics["low"]
        if key_span < _SPARSE_DISTANCE * metrics["size"]:
            return cls(distinct_df, [(metrics["low"], metrics["high"])])
        bucket = shiftright(first_col, max(key_span.bit_length() - _BUCKET_BITS, 0))
        bucket_bounds = (
            distinct_df.groupBy(bucket)
            .agg(F.min(first_col), F.max(first_col))
            .collect()
        )
        return cls(
            distinct_df, _merge_nearby_ranges(sorted(row[1:] for row in bucket_bounds))
        )

    def renamed(self, *columns: str) -> KeySet:
        return KeySet(self.keys.toDF(*columns), self.ranges)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows that match one of the keys, joining on the key column names."""
        pruned_df = df.filter(within(self.keys.columns[0], self.ranges))
        return join_groups(pruned_df, self.keys, self.keys.columns, "left_semi")


def filter_by_key_sets(df: DataFrame, key_sets: Iterable[KeySet]) -> DataFrame:
    """Return the rows that match any key set, in a single scan and without duplicating rows."""
    key_sets = [key_set for key_set in key_sets if key_set.ranges]
    if len(key_sets) == 1:
        return key_sets[0].narrow(df)
    flag_cols = [f"_holds_{index}" for index in range(len(key_sets))]
    flagged_df = df.filter(
        any_of(within(key_set.keys.columns[0], key_set.ranges) for key_set in key_sets)
    )
    for flag_col, key_set in zip(flag_cols, key_sets, strict=True):
        keys_df = key_set.keys.withColumn(flag_col, lit(True))
        flagged_df = join_groups(flagged_df, keys_df, key_set.keys.columns, "left")
    return flagged_df.filter(any_of(map(col, flag_cols))).drop(*flag_cols)


def materialise_with_ranges(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Ranges]]:
    """Materialise ``df`` and collect each column's min/max range, if any, in the same pass."""
    bound_exprs = {
        f"{agg}_{c}": expr(f"{agg}(`{c}`)") for c in columns for agg in ("min", "max")
    }
    materialised_df, metrics = materialise_with_metrics(
        df, size=count("*"), **bound_exprs
    )
    column_bounds = {
        name: (metrics[f"min_{name}"], metrics[f"max_{name}"]) for name in columns
    }
    return materialised_df, {
        name: [] if None in bounds else [bounds]
        for name, bounds in column_bounds.items()
    }


def _merge_nearby_ranges(ranges: Ranges) -> Ranges:
    indices_by_gap_desc = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap_desc[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]
