"""Denormalised data mart with one row per session fact.

Payments and services are aggregated per session before joining, which avoids join fan-out when a
session has several of each.
"""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    when,
    zeroifnull,
)

from starloom.functions.columns import any_of
from starloom.functions.money import is_paid, amount_or_zero
from starloom.functions.times import month_key
from starloom.operators.frames import Tables
from starloom.operators.pruning import KeySet
from starloom.plans.facts import session_facts
from starloom.runtime.scratch import materialise
from starloom.sources.store import Store

MART_TABLE = "session_mart"


def publish_mart(
    source: Tables, store: Store, months: Sequence[int | None] | None = None
) -> DataFrame:
    """Write the mart partitioned by month, or overwrite only ``months`` (each yyyyMM or None)."""
    draft = store.draft()
    filtered_source = source if months is None else _filter_by_months(source, months)
    draft.replace_partitions(
        MART_TABLE, build_mart_rows(filtered_source), "start_month", months
    )
    return draft.publish()[MART_TABLE]


def _filter_by_months(source: Tables, months: Sequence[int | None]) -> Tables:
    """Filter the source to sessions starting in ``months`` and their payments and service links."""
    month_filter = any_of(month_key("starttime").eqNullSafe(month) for month in months)
    sessions = materialise(source["sessions"].filter(month_filter))
    session_ids = KeySet.of(sessions.select("sessionid"))
    child_tables = {
        name: session_ids.narrow(source[name])
        for name in ("payments", "session_services")
    }
    return ChainMap({"sessions": sessions, **child_tables}, source)


def build_mart_rows(source: Tables) -> DataFrame:
    """Return each session fact with its dimension names, amount paid and services used."""
    payments = (
        source["payments"]
        .groupBy("sessionid")
        .agg(
            count("*").alias("payments"),
            F.sum(when(is_paid("paymentstatus"), col("paymentamount"))).alias("paid"),
        )
    )
    # A session links to a service at most once, so collect_list is bounded by the catalogue size.
    services = (
        source["session_services"]
        .join(source["services"], "serviceid")
        .groupBy("sessionid")
        .agg(
            sort_array(collect_list("servicename")).alias("service_names"),
            F.sum("servicecost").alias("service_total"),
        )
    )
    return (
        session_facts(source)
        .join(payments, "sessionid", "left")
        .join(services, "sessionid", "left")
        .select(
            col("sessionid").alias("session_id"),
            "start_month",
            col("customername").alias("customer_name"),
            col("staffname").alias("staff_name"),
            col("typename").alias("table_type"),
            col("amountbilled").alias("amount_billed"),
            zeroifnull("payments").alias("payments"),
            amount_or_zero("paid").alias("paid"),
            coalesce("service_names", array()).alias("service_names"),
            amount_or_zero("service_total").alias("service_total"),
        )
    )


def session_summary(warehouse: Tables) -> DataFrame:
    """Return each stored session fact with its dimensions and its payment and service totals."""

    def aggregate_by_session(
        table_name: str, amount_col: str, count_alias: str, total_alias: str
    ) -> DataFrame:
        grouped = warehouse[table_name].groupBy("session_key")
        return grouped.agg(
            count("*").alias(count_alias), F.sum(amount_col).alias(total_alias)
        )

    payments = aggregate_by_session(
        "fact_payment", "payment_amount", "payments", "payment_total"
    )
    services = aggregate_by_session(
        "fact_session_service", "service_cost", "services", "service_total"
    )
    return (
        warehouse["fact_session"]
        .join(warehouse["dim_customer"], "customer_key")
        .join(warehouse["dim_staff"], "staff_key")
        .join(warehouse["dim_table"], "table_key")
        .join(payments, "session_key", "left")
        .join(services, "session_key", "left")
        .select(
            "session_id",
            "session_key",
            "customer_email",
            "staff_name",
            "table_number",
            "table_type",
            "start_date_key",
            "end_date_key",
            "amount_billed",
            zeroifnull("payments").alias("payments"),
            amount_or_zero("payment_total").alias("payment_total"),
            zeroifnull("services").alias("services"),
            amount_or_zero("service_total").alias("service_total"),
        )
    )
