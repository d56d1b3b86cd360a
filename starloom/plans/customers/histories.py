"""Purge or copy customers with their full history, preserving referential integrity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starloom.functions.money import total
from starloom.functions.times import timestamp_literal
from starloom.model.operational import (
    CUSTOMERS,
    OPERATIONAL_TABLES,
    PAYMENTS,
    SERVICES,
    SESSION_SERVICES,
    SESSIONS,
    STAFF,
    TABLE_TYPES,
    TABLES,
)
from starloom.model.table import OperationalTable
from starloom.operators.constraints import FOREIGN, get_constraints
from starloom.operators.frames import Tables, union_all
from starloom.operators.verification import validate_no_new_orphans
from starloom.runtime.scratch import materialise
from starloom.sources.store import Store


def purge_inactive_histories(
    source: Tables, store: Store, inactive_since: datetime
) -> DataFrame:
    """Cascade-delete customers whose sessions all began before the cutoff, and publish four tables.

    Customers with no sessions or any null session start time are retained. Returns one row per
    purged customer. Earlier store versions still contain the data until their directories expire.
    """
    purged_customers_df = materialise(
        source[SESSIONS.name]
        .groupBy("customerid")
        .agg(
            F.max("starttime").alias("last_start"),
            every(isnotnull("starttime")).alias("all_dated"),
            total("amountbilled").alias("billed"),
        )
        .filter(
            col("all_dated") & (col("last_start") < timestamp_literal(inactive_since))
        )
        .join(source[CUSTOMERS.name], "customerid", "left_semi")
    )
    purged_sessions_df = materialise(
        source[SESSIONS.name]
        .join(purged_customers_df, "customerid", "left_semi")
        .select("sessionid", "customerid")
    )
    purged_by_table = {
        CUSTOMERS.name: purged_customers_df,
        SESSIONS.name: purged_sessions_df,
    }

    def exclude_purged_rows(
        table: OperationalTable, parent: OperationalTable
    ) -> DataFrame:
        retained_df = source[table.name].join(
            purged_by_table[parent.name], list(parent.primary_key), "left_anti"
        )
        return retained_df.select(*table.columns)

    draft = store.draft()
    parent_by_table = {
        CUSTOMERS: CUSTOMERS,
        SESSIONS: CUSTOMERS,
        SESSION_SERVICES: SESSIONS,
        PAYMENTS: SESSIONS,
    }
    draft.replace_all(
        {
            table.name: exclude_purged_rows(table, parent)
            for table, parent in parent_by_table.items()
        }
    )
    affected_foreign_keys = [
        c
        for c in get_constraints(parent_by_table, FOREIGN)
        if c.target.table.name in purged_by_table
    ]
    validate_no_new_orphans(source, draft, affected_foreign_keys)
    draft.publish()

    counts_df = _add_history_counts(purged_customers_df, purged_sessions_df, source)
    return counts_df.select(
        "customerid", "last_start", "sessions", "links", "payments", "billed"
    )


def publish_consistent_subset(
    source: Tables, store: Store, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Publish a sample of customers with their histories and every row that they reference.

    Sampling hashes the customer id, so it is deterministic and independent of activity. Returns the
    row counts in the subset for each sampled customer.
    """
    draft = store.blank_draft()

    def select_related_rows(
        table: OperationalTable, related: OperationalTable, join_key: str
    ) -> DataFrame:
        keys_df = draft[related.name].select(join_key)
        if join_key in related.foreign_keys:
            keys_df = keys_df.distinct()
        return (
            source[table.name]
            .join(keys_df, join_key, "left_semi")
            .select(*table.columns)
        )

    normalised_hash = shiftrightunsigned(xxhash64("customerid", lit(seed)), 11) / (
        1 << 53
    )
    draft.replace(
        CUSTOMERS.name, source[CUSTOMERS.name].filter(normalised_hash < fraction)
    )
    for stage in (
        [(SESSIONS, CUSTOMERS, "customerid")],
        [
            (SESSION_SERVICES, SESSIONS, "sessionid"),
            (PAYMENTS, SESSIONS, "sessionid"),
            (STAFF, SESSIONS, "staffid"),
            (TABLES, SESSIONS, "tablenumber"),
        ],
        [
            (SERVICES, SESSION_SERVICES, "serviceid"),
            (TABLE_TYPES, TABLES, "tabletypeid"),
        ],
    ):
        draft.replace_all(
            {
                table.name: select_related_rows(table, related, key)
                for table, related, key in stage
            }
        )
    validate_no_new_orphans(source, draft, get_constraints(OPERATIONAL_TABLES, FOREIGN))

    subset = draft.publish()
    counts_df = _add_history_counts(
        subset[CUSTOMERS.name], subset[SESSIONS.name], subset
    )
    return counts_df.select("customerid", "sessions", "links", "payments")


def _add_history_counts(
    customers_df: DataFrame, sessions_df: DataFrame, child_tables: Tables
) -> DataFrame:
    """Add each customer's counts of sessions, session-service links and payments."""
    child_rows_df = union_all(
        child_tables[table.name].select("sessionid", lit(kind).alias("kind"))
        for kind, table in (("links", SESSION_SERVICES), ("payments", PAYMENTS))
    )
    session_keys_df = sessions_df.select("sessionid", "customerid")
    history_df = child_rows_df.join(session_keys_df, "sessionid").unionByName(
        session_keys_df.withColumn("kind", lit("sessions"))
    )
    kinds = ["sessions", "links", "payments"]
    count_exprs = [count_if(col("kind") == kind).alias(kind) for kind in kinds]
    counts_df = history_df.groupBy("customerid").agg(*count_exprs)
    return customers_df.join(counts_df, "customerid", "left").fillna(0, kinds)
