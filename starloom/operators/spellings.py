"""Canonicalise strings to emulate a collation that ignores case and trailing spaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    min_by,
    octet_length,
    struct,
    zeroifnull,
)

from starloom.functions.text import normalise_text
from starloom.operators.groups import with_group_aggregates
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise_with_metrics

# Broadcasting a lookup of this size is far cheaper than shuffling the whole table for one column.
MAX_BROADCAST_BYTES = 64 << 20


def canonicalise_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with its most frequent spelling in the column, or the smallest on a tie.

    Plain equality then behaves like a case-insensitive comparison. Collated columns would too, but
    they turn every downstream hash aggregate into a sort and pick a spelling nondeterministically.
    Only the spellings that change are joined back, so the lookup tables are usually small.
    """

    def build_lookup(column: str) -> DataFrame:
        counts_df = (
            df.groupBy(column)
            .count()
            .dropna()
            .withColumn("_folded", normalise_text(column))
        )
        canonical_spelling = min_by(column, struct(-col("count"), column))
        canonical_df = with_group_aggregates(
            counts_df, ["_folded"], _usual=canonical_spelling
        )
        lookup_df, metrics = materialise_with_metrics(
            canonical_df.filter(col(column) != col("_usual")).select(column, "_usual"),
            size=zeroifnull(F.sum(octet_length(column) + octet_length("_usual"))),
        )
        return (
            broadcast(lookup_df)
            if metrics["size"] <= MAX_BROADCAST_BYTES
            else lookup_df
        )

    result_df = df
    for column, lookup_df in map_concurrently(
        df.sparkSession, columns, build_lookup
    ).items():
        joined_df = result_df.join(lookup_df, column, "left")
        result_df = joined_df.withColumn(column, coalesce("_usual", column)).drop(
            "_usual"
        )
    return result_df.select(*df.columns)
