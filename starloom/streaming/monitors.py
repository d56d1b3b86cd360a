"""Streaming jobs that monitor the change feed.

Event logs are sorted by session ID, so each micro-batch reads only the key ranges of its sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    unix_date,
    when,
)

from starloom.functions.columns import all_not_null
from starloom.functions.times import date_of, days_spanned, hour_start, seconds_between
from starloom.model.operational import PAYMENTS, SESSIONS
from starloom.operators.changes import DELETED, affects_table, is_delete, is_insert
from starloom.operators.frames import union_all
from starloom.operators.groups import with_group_aggregates
from starloom.operators.pruning import KeySet
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Draft
from starloom.streaming.sink import StreamingJob, deduplicate_stream

ACTIVITY = "change_activity"
PAIRS = "payment_pairs"
ALERTS = "overdue_sessions"

_INSERTS = "inserts"
_SESSION_EVENTS = "session_events"
_PENDING_SESSIONS = "waiting_sessions"


def watch_activity(
    feed: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> StreamingJob:
    """Maintain change counts and the maximum delivery lag per table and hour."""
    group_keys = ["table_name", "hour_start"]
    lag_seconds = floor(seconds_between("changed_at", "received_at")).cast("long")
    count_conditions = {
        "changes": lit(True),
        "inserts": is_insert(),
        "updates": col("op") == "U",
        "deletes": is_delete(),
        "late_changes": lag_seconds > late_after.total_seconds(),
    }
    changes = feed.select("change_id", "table_name", "op", "changed_at", "received_at")
    metrics = deduplicate_stream(changes).select(
        "table_name",
        hour_start("changed_at").alias("hour_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        lag_seconds.alias("max_lag_seconds"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
    max_lag = F.max("max_lag_seconds").alias("max_lag_seconds")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        # The table has one row per source table and hour, so rewriting it is cheap.
        combined_df = (
            batch_df.unionByName(draft[ACTIVITY]) if ACTIVITY in draft else batch_df
        )
        draft.replace(
            ACTIVITY, combined_df.groupBy(*group_keys).agg(*sum_exprs, max_lag)
        )

    return StreamingJob(metrics, process_batch)


def match_payments(
    feed: DataFrame, max_wait: timedelta = timedelta(hours=24)
) -> StreamingJob:
    """Join session inserts to payments inserted up to ``max_wait`` later and append the pairs.

    Either side can arrive first and lateness is unbounded, so a stream-stream join could never
    evict its state, nor would it split a skewed session key. Instead, inserts are logged and each
    micro-batch is joined with the earlier inserts for its sessions within the relevant time range.
    """
    is_session = affects_table(SESSIONS)
    is_payment = affects_table(PAYMENTS) & all_not_null("sessionid")
    inserts = feed.filter(is_insert() & (is_session | is_payment)).select(
        is_session.alias("opening"),
        *(
            "change_id",
            "changed_at",
            "sessionid",
            "customerid",
            "paymentid",
            "paymentamount",
        ),
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        history_df = draft.get(_INSERTS)
        new_df = draft.append(_INSERTS, batch_df, ["sessionid"])
        if history_df is None:
            draft.append(PAIRS, _join_session_payments(new_df, new_df, max_wait))
            return
        bound_exprs = (F.min("changed_at") - max_wait, F.max("changed_at") + max_wait)
        bounds = new_df.agg(*(bound.cast("string") for bound in bound_exprs)).first()
        pruned_df = KeySet.of(new_df.select("sessionid")).narrow(history_df)
        in_range_df = pruned_df.filter(
            col("changed_at").between(*map(_timestamp_literal, bounds))
        )
        pairs = [
            _join_session_payments(new_df, in_range_df.unionByName(new_df), max_wait),
            _join_session_payments(in_range_df, new_df, max_wait),
        ]
        draft.append(PAIRS, union_all(pairs))

    return StreamingJob(deduplicate_stream(inserts), process_batch)


def watch_overdue(
    feed: DataFrame, timeout: timedelta = timedelta(hours=6)
) -> StreamingJob:
    """Maintain an alert for each session that stayed open longer than ``timeout``.

    The clock is the maximum event time across all session changes. Late events can change when a
    session opened or closed, so both event types are logged. Each micro-batch recomputes its
    sessions and retracts alerts that no longer apply. Open sessions that are not yet overdue are
    stored in a separate pending table.
    """
    key_columns = ["sessionid"]
    events = feed.filter(affects_table(SESSIONS)).select(
        *("sessionid", "change_id", "changed_at", "tablenumber"),
        (is_insert() & isnull("endtime")).alias("opens"),
        (is_delete() | all_not_null("endtime")).alias("closes"),
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        max_event_time = greatest(
            F.max("changed_at"), _timestamp_literal(draft.state.get("clock"))
        )
        (draft.state["clock"],) = batch_df.agg(max_event_time.cast("string")).first()
        new_events = draft.append(
            _SESSION_EVENTS, batch_df.filter("opens OR closes"), key_columns
        )
        affected_keys = KeySet.of(new_events.select(*key_columns))
        sessions = _get_open_periods(
            materialise(affected_keys.narrow(draft[_SESSION_EVENTS]))
        )
        if _PENDING_SESSIONS in draft:
            sessions = sessions.unionByName(
                draft[_PENDING_SESSIONS].join(
                    affected_keys.keys, key_columns, "left_anti"
                )
            )
        sessions = materialise(sessions)

        is_overdue = (
            coalesce("closed_at", _timestamp_literal(draft.state["clock"]))
            > col("opened_at") + timeout
        )
        alerts = sessions.filter(is_overdue).withColumn(DELETED, lit(False))
        if ALERTS in draft:
            retractions = sessions.filter(~is_overdue).join(
                affected_keys.narrow(draft[ALERTS]), key_columns, "semi"
            )
            alerts = alerts.unionByName(retractions.withColumn(DELETED, lit(True)))
        run_concurrently(
            draft.store.spark,
            lambda: draft.patch(ALERTS, alerts, key_columns),
            lambda: draft.replace(
                _PENDING_SESSIONS, sessions.filter(~is_overdue & isnull("closed_at"))
            ),
        )

    return StreamingJob(events, process_batch)


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def _join_session_payments(
    sessions: DataFrame, payments: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Range-join session and payment inserts, binning by day to limit the candidate pairs."""
    sessions = sessions.filter("opening").select(
        col("change_id").alias("session_change_id"),
        "sessionid",
        "customerid",
        col("changed_at").alias("opened_at"),
        explode(days_spanned("changed_at", col("changed_at") + max_wait)).alias("day"),
    )
    payments = payments.filter("NOT opening").drop("customerid")
    wait_seconds = seconds_between("opened_at", "changed_at")
    return (
        payments.withColumn("day", unix_date(date_of("changed_at")))
        .join(sessions, ["sessionid", "day"])
        .filter(wait_seconds.between(0, int(max_wait.total_seconds())))
        .select(
            "session_change_id",
            col("change_id").alias("payment_change_id"),
            *("sessionid", "customerid", "paymentid", "paymentamount"),
            floor(wait_seconds).cast("long").alias("wait_seconds"),
        )
    )


def _get_open_periods(events: DataFrame) -> DataFrame:
    """Return each opened session's first open time and first subsequent close time, if any."""
    change_id = col("change_id")
    open_change_id = when(col("opens"), change_id)
    close_change_id = when(col("closes") & (change_id > col("opening_id")), change_id)
    return (
        with_group_aggregates(events, ["sessionid"], opening_id=F.min(open_change_id))
        .filter(all_not_null("opening_id"))
        .groupBy("sessionid")
        .agg(
            min_by("tablenumber", open_change_id).alias("tablenumber"),
            min_by("changed_at", open_change_id).alias("opened_at"),
            min_by("changed_at", close_change_id).alias("closed_at"),
        )
    )
