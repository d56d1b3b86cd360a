"""As-of joins for point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnotnull,
    struct,
    xxhash64,
)

from starloom.operators.frames import union_all
from starloom.operators.groups import join_groups
from starloom.operators.ordered import running_max, split_into_ranges

MAX_INLINE_HISTORY = 64


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key_column: str,
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add to each row the maximum value in its key's history at or before the row's timestamp.

    ``history`` has ``key_column``, ``time_column`` and ``value_column``. To get the latest entry,
    make the value a struct that starts with a sequence number. Timestamps must not be null.

    If every key's history is short, it is joined as an array and the rows need no sorting. Otherwise
    rows and history are scanned together in time order, which is linear regardless of key skew.
    """
    history = history.groupBy(key_column, time_column).agg(
        F.max(value_column).alias(value_column)
    )
    if (
        history.groupBy(key_column)
        .count()
        .filter(col("count") > MAX_INLINE_HISTORY)
        .isEmpty()
    ):
        entries = history.groupBy(key_column).agg(
            collect_list(struct(time_column, value_column)).alias("_entries")
        )
        prior_entries = F.filter(
            "_entries", lambda entry: entry[time_column] <= col(time_column)
        )
        as_of_value = array_max(prior_entries[value_column]).alias(value_column)
        return join_groups(df, entries, [key_column], "left").select(
            *df.columns, as_of_value
        )

    # History has a null _tie, so it sorts before input rows with the same timestamp, which the hash distributes.
    timeline = union_all([df.withColumn("_tie", xxhash64(*df.columns)), history])
    order_columns = [time_column, "_tie"]
    partitioned = split_into_ranges(timeline, [key_column], order_columns)
    with_running_max = running_max(
        partitioned, [key_column], order_columns, col(value_column), value_column
    )
    return with_running_max.filter(isnotnull("_tie")).select(*df.columns, value_column)
