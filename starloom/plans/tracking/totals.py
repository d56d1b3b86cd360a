"""Stored per-customer aggregates, refreshed incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.functions.money import total
from starloom.model.operational import SESSIONS
from starloom.operators.changes import DELETED, affects_table, get_current_rows
from starloom.operators.groups import join_groups
from starloom.operators.merge import join_target_and_source
from starloom.runtime.scratch import materialise
from starloom.sources.store import Store, Version

TOTALS_TABLE = "customer_totals"
_KEY = ["customerid"]


def build_totals(sessions: DataFrame, store: Store) -> Version:
    """Store each customer's session count, total billed amount and latest session start."""
    return store.save(**{TOTALS_TABLE: _aggregate_by_customer(sessions)})


def refresh_totals(snapshot: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Refresh totals for the old and new customers of changed sessions, and return all totals.

    The latest session start cannot be reverted by subtraction, so those customers are recomputed.
    ``action`` indicates whether a row was inserted, updated or unchanged.
    """
    draft = store.draft()
    changes = feed.filter(affects_table(SESSIONS))
    old_rows = snapshot.join(
        changes.select("sessionid").distinct(), "sessionid", "left_semi"
    )
    affected_customers = materialise(
        old_rows.select(*_KEY).union(changes.select(*_KEY)).dropna().distinct()
    )

    sessions = join_groups(
        get_current_rows(snapshot, feed, SESSIONS), affected_customers, _KEY
    )
    joined = join_target_and_source(
        draft[TOTALS_TABLE].join(affected_customers, _KEY, "left_semi"),
        _aggregate_by_customer(sessions),
        _KEY,
    )
    differences = materialise(
        joined.filter("NOT target <=> source").selectExpr(
            *_KEY,
            "source.sessions",
            "source.billed",
            "source.last_start",
            f"source IS NULL AS {DELETED}",
            "if(target IS NULL, 'inserted', 'updated') AS action",
        )
    )
    draft.patch(TOTALS_TABLE, differences.drop("action"), _KEY)
    refreshed = draft.publish()[TOTALS_TABLE].join(
        differences.select(*_KEY, "action"), _KEY, "left"
    )
    return refreshed.fillna({"action": "unchanged"})


def _aggregate_by_customer(sessions: DataFrame) -> DataFrame:
    return (
        sessions.dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("sessions"),
            total("amountbilled").alias("billed"),
            F.max("starttime").alias("last_start"),
        )
    )
