"""Attach group-level values to each row without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starloom.functions.columns import all_of


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per group, using null-safe key equality.

    Adaptive query execution splits a skewed key only if each side of the join has its own shuffle
    that no later step relies on. A plain join would share its partitioning with the aggregation
    that built ``groups_df``, or with a downstream one; the null-safe join cannot.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(groups_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unbounded window partitioned by ``keys``."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return join_groups(df, df.groupBy(*keys).agg(*aliased_aggs), keys)
