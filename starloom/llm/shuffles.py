"""Helpers that keep shuffles small and balanced under skew, where one key may hold a third of all rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from starloom.llm.columns import unused_column_names
from starloom.runtime.scratch import materialise, materialise_with_metrics
from starloom.runtime.session import session_settings

# Maximum number of salt buckets per key. Adaptive query execution may split a bucket further.
MAX_SALTS = 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and immediately clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(rows)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the given aggregates in the same pass."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise_with_metrics(rows, **metrics)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(rows: DataFrame, salt_columns: Sequence[str]) -> Column:
    """Return a salt that distributes the rows of one key across shuffle partitions."""
    return pmod(
        xxhash64(*salt_columns), lit(min(get_shuffle_partitions(rows), MAX_SALTS))
    ).cast("int")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Lookup rows are replicated only for the salts their key uses, so cold keys add no extra copies.
    """
    (salt,) = unused_column_names(rows, "salt")
    salted = rows.withColumn(salt, compute_salt(rows, salt_columns))
    replicated = salted.select(*keys, salt).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates grouped by non-null ``keys`` to each row, salted so no task gets a whole group."""
    salted = rows.withColumn("salt", compute_salt(rows, salt_columns))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*keys).agg(collect_set("salt").alias("salt"), *agg_exprs)
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def with_row_ids(rows: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row id and return the checkpointed DataFrame with the id column's name."""
    (id_column,) = unused_column_names(rows, "row")
    return (
        checkpoint(rows.withColumn(id_column, monotonically_increasing_id())),
        id_column,
    )
