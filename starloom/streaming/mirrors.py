"""Tables maintained from the change feed. Each job expects its store to contain the initial table.

Tables and logs are stored in key order, and a batch reads only the key ranges that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, min_by, when

from starloom.functions.times import date_of
from starloom.model.operational import CUSTOMERS, PAYMENTS, SESSIONS
from starloom.model.table import OperationalTable
from starloom.model.warehouse import DIM_CUSTOMER, DIM_DATE
from starloom.operators.changes import DELETED, affects_table, is_delete, latest_changes
from starloom.operators.groups import with_group_aggregates
from starloom.operators.merge import plan_merge
from starloom.operators.pruning import KeySet
from starloom.plans.warehouse.load import last_key_state_name
from starloom.plans.warehouse.rows import (
    build_date_dimension,
    customer_rows,
    payment_columns,
)
from starloom.runtime.scratch import materialise
from starloom.sources.store import Draft
from starloom.streaming.sink import StreamingJob

PAYMENT_FACTS = "payment_facts"

_PAYMENT_EVENTS = "payment_events"


def build_initial_mirror(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the schema that ``track_table`` stores."""
    return snapshot.withColumn("last_change_id", lit(None).cast("long"))


def track_table(table: OperationalTable, feed: DataFrame) -> StreamingJob:
    """Maintain a mirror of a tracked table, with the timestamp and ID of each row's last change.

    Spark's state store holds the latest change per key, including deletes, so an older change that
    arrives late neither overwrites a newer one nor restores a deleted row.
    """
    if not table.tracked:
        raise ValueError(f"{table.name} is not a tracked table")
    column_renames = {"changed_at": table.stamp, "change_id": "last_change_id"}
    latest = latest_changes(feed, table).withColumnsRenamed(column_renames)
    return StreamingJob(
        latest, lambda batch, draft: draft.patch(table.name, batch, table.primary_key)
    )


def sync_customers(feed: DataFrame) -> StreamingJob:
    """Maintain the customer dimension with the standard merge, limited to each batch's customers."""
    key = list(DIM_CUSTOMER.business_key)
    state_name = last_key_state_name(DIM_CUSTOMER)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        batch = materialise(batch)
        affected_keys = KeySet.of(batch.select(*CUSTOMERS.primary_key).toDF(*key))
        target = affected_keys.narrow(draft[DIM_CUSTOMER.name])
        source = customer_rows({CUSTOMERS.name: batch.filter(~col(DELETED))}, draft)
        merge = plan_merge(target, source, DIM_CUSTOMER, draft.state[state_name])
        draft.patch(DIM_CUSTOMER.name, merge.patch, key)
        draft.state[state_name] += merge.counts["inserted"]

    return StreamingJob(latest_changes(feed, CUSTOMERS), process_batch)


def sync_dates(feed: DataFrame) -> StreamingJob:
    """Extend the date dimension with every date seen in a session or payment insert or update."""
    session_dates = when(
        affects_table(SESSIONS), array(date_of("starttime"), date_of("endtime"))
    )
    dates = session_dates.when(affects_table(PAYMENTS), array("paymentdate"))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        # A date row is fully determined by its key, so the upsert only has to insert missing dates.
        new_dates = build_date_dimension(batch).join(
            draft[DIM_DATE.name], "date_key", "left_anti"
        )
        draft.append(DIM_DATE.name, new_dates)

    return StreamingJob(feed.filter(~is_delete()).select(explode(dates)), process_batch)


def build_initial_payment_facts(payments: DataFrame) -> DataFrame:
    """Convert the snapshot's payments to the schema that ``keep_payment_facts`` stores."""
    facts = payments.select(
        *payment_columns(), lit(None).cast("long").alias("source_change_id")
    )
    return facts.sortWithinPartitions("payment_id")


def keep_payment_facts(feed: DataFrame) -> StreamingJob:
    """Maintain payment facts, which are inserted and deleted but never updated.

    A fact takes its values from the payment's first event after its last delete. A late delete can
    make any previously received event the first, so events are logged, and each batch recomputes
    only the payments it affects.
    """
    key = ["payment_id"]
    event_id = col("source_change_id")
    is_deleted = col(DELETED)
    events = feed.filter(affects_table(PAYMENTS)).select(
        *payment_columns(),
        col("change_id").alias("source_change_id"),
        is_delete().alias(DELETED),
    )
    value_columns = [name for name in events.columns if name not in (*key, DELETED)]

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        affected_keys = KeySet.of(
            draft.append(_PAYMENT_EVENTS, batch, key).select(*key)
        )
        history = materialise(affected_keys.narrow(draft[_PAYMENT_EVENTS]))
        history = with_group_aggregates(
            history, key, last_delete=F.max(when(is_deleted, event_id))
        )
        active_event_id = when(
            isnull("last_delete") | (event_id > col("last_delete")), event_id
        )
        recomputed_facts = history.groupBy(*key, "last_delete").agg(
            *(min_by(name, active_event_id).alias(name) for name in value_columns),
            F.min(active_event_id).isNull().alias(DELETED),
        )
        # A snapshot row precedes all changes, so it can only be superseded after a delete.
        snapshot_facts = affected_keys.narrow(
            draft[PAYMENT_FACTS].filter(event_id.isNull())
        )
        changes = (
            recomputed_facts.join(
                snapshot_facts.select(*key, lit(True).alias("seated")), key, "left"
            )
            .filter("seated IS NULL OR last_delete IS NOT NULL")
            .select(*events.columns)
        )
        draft.patch(PAYMENT_FACTS, changes, key)

    return StreamingJob(events, process_batch)
