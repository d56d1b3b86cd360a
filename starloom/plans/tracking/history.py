"""Row history (SCD Type 2) and point-in-time lookups, which Type 1 dimensions cannot provide."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from starloom.model.operational import OPERATIONAL_TABLES, SERVICES
from starloom.model.table import OperationalTable
from starloom.operators.as_of import as_of_join
from starloom.operators.changes import affects_table, get_current_tables, is_delete
from starloom.operators.frames import Tables, union_all
from starloom.operators.groups import join_groups
from starloom.operators.ordered import (
    next_value,
    previous_value,
    running_sum,
    split_into_ranges,
)
from starloom.runtime.scratch import materialise


def build_row_history(
    snapshot: DataFrame, feed: DataFrame, table: OperationalTable
) -> DataFrame:
    """Return every version of each row with its validity period.

    No-op changes do not create a version. The snapshot version has a null ``valid_from``.
    Only rows affected by the feed are sorted.
    """
    key = list(table.primary_key)
    order = ["change_id"]
    values = struct(*table.values)
    state = col("state")
    changes = feed.filter(affects_table(table))
    changed_keys = changes.select(*key).distinct()

    # A row's state is null while it is deleted. The snapshot has no change id, so it sorts first.
    new_state = when(~is_delete(), values).alias("state")
    events = union_all(
        [
            changes.select(*key, "change_id", "changed_at", new_state).distinct(),
            snapshot.join(changed_keys, key, "left_semi").select(
                *key, values.alias("state")
            ),
        ]
    )
    events = previous_value(
        split_into_ranges(events, key, order), key, order, state, "before"
    )
    transitions = materialise(
        events.filter(~state.eqNullSafe(col("before"))).drop("before")
    )
    transitions = running_sum(
        transitions, key, order, state.isNotNull().cast("int"), "version_no"
    )
    versions = next_value(transitions, key, order, col("changed_at"), "valid_to")

    unchanged_rows = snapshot.join(changed_keys, key, "left_anti").select(
        *key, values.alias("state"), lit(1).alias("version_no")
    )
    return union_all([versions.filter(state.isNotNull()), unchanged_rows]).select(
        *key,
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def get_point_in_time_prices(snapshot: Tables, feed: DataFrame) -> DataFrame:
    """Return each current session-service link with its cost at session start and current cost."""
    current = get_current_tables(snapshot, feed, OPERATIONAL_TABLES)
    session_starts = current["sessions"].select("sessionid", "starttime").dropna()
    session_services = join_groups(
        current["session_services"], session_starts, ["sessionid"]
    )
    cost = when(~is_delete(), col("servicecost")).alias("cost")
    prices = feed.filter(affects_table(SERVICES)).select(
        "serviceid",
        col("changed_at").alias("starttime"),
        struct("change_id", cost).alias("price"),
    )
    cost_at_start = when(isnull("price"), col("first_cost")).otherwise(
        col("price.cost")
    )
    initial_costs = snapshot["services"].selectExpr(
        "serviceid", "servicecost AS first_cost"
    )
    current_costs = current["services"].selectExpr(
        "serviceid", "servicecost AS cost_now"
    )
    # Materialise the catalogue so Spark knows its actual size and can plan a broadcast up front.
    costs = materialise(initial_costs.join(current_costs, "serviceid", "full_outer"))
    return (
        as_of_join(session_services, prices, "serviceid", "starttime", "price")
        .join(costs, "serviceid", "left")
        .select(
            "sessionid",
            "serviceid",
            col("price.change_id").alias("price_change_id"),
            cost_at_start.alias("cost_then"),
            "cost_now",
        )
    )
