"""Revenue, payment and receivables reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from starloom.functions.money import TOTAL_TYPE, is_paid, amount_or_zero, total
from starloom.operators.frames import Tables, union_all
from starloom.operators.ordered import RANGE_COLUMN, running_sum
from starloom.plans.facts import dated_facts, session_facts
from starloom.runtime.scratch import materialise


def rollup(source: Tables) -> DataFrame:
    """Roll up sessions, distinct customers, hours and revenue by year, month and table type."""
    rollup_columns = ["cal_year", "cal_month", "table_type"]
    level = (
        when(grouping("cal_year") == 1, "all")
        .when(grouping("cal_month") == 1, "year")
        .when(grouping("table_type") == 1, "month")
        .otherwise("type")
    )
    # Pre-aggregate by customer before the rollup expands each row into four grouping sets.
    per_customer_df = (
        dated_facts(source)
        .groupBy(
            year("start_date").alias("cal_year"),
            month("start_date").alias("cal_month"),
            col("typename").alias("table_type"),
            "customerid",
        )
        .agg(
            count("*").alias("visits"),
            F.sum("totaltimehours").alias("hours"),
            F.sum("amountbilled").alias("billed"),
        )
    )
    return (
        per_customer_df.rollup(*rollup_columns)
        .agg(
            level.alias("level"),
            F.sum("visits").alias("sessions"),
            count_distinct("customerid").alias("customers"),
            zeroifnull(F.sum("hours")).alias("hours"),
            total("billed").alias("billed"),
        )
        .select("level", *rollup_columns, "sessions", "customers", "hours", "billed")
    )


def daily_balance(source: Tables) -> DataFrame:
    """Aggregate bills by start date and payments by payment date, with the running balance."""
    facts_df = materialise(
        session_facts(source).select("sessionid", "start_date", "amountbilled")
    )
    payments_df = _get_paid_payments(source).join(facts_df, "sessionid", "left_semi")
    ledger_df = union_all(
        [
            facts_df.selectExpr(
                "start_date AS full_date", "1 AS session", "amountbilled"
            ),
            payments_df.selectExpr(
                "paymentdate AS full_date", "1 AS payment", "paymentamount"
            ),
        ]
    )
    daily_df = materialise(
        ledger_df.dropna(subset="full_date")
        .groupBy("full_date")
        .agg(
            count("session").alias("sessions"),
            count("payment").alias("payments"),
            total("amountbilled").alias("billed"),
            total("paymentamount").alias("paid"),
        )
    )
    # Partition the running sum by year, so the only global window has one row per year.
    partitioned_df = daily_df.withColumn(RANGE_COLUMN, year("full_date"))
    balances_df = running_sum(
        partitioned_df, [], ["full_date"], col("billed") - col("paid"), "balance"
    )
    return balances_df.select(*daily_df.columns, col("balance").cast(TOTAL_TYPE))


def receivables(source: Tables, as_of_date: date) -> DataFrame:
    """Sum each customer's outstanding amounts by aging bucket on ``as_of_date``.

    Overpayments do not offset other bills.
    """
    received_df = (
        _get_paid_payments(source)
        .groupBy("sessionid")
        .agg(F.sum("paymentamount").alias("received"))
    )
    amount_due = col("debt")
    age_days = datediff(lit(as_of_date), "start_date")
    aging_buckets = {
        "due_30": age_days <= 30,
        "due_60": age_days.between(31, 60),
        "due_90": age_days.between(61, 90),
        "due_older": age_days > 90,
    }
    return (
        session_facts(source)
        .filter(col("start_date") < as_of_date)
        .join(received_df, "sessionid", "left")
        .withColumn("debt", col("amountbilled") - amount_or_zero("received"))
        .filter(amount_due > 0)
        .groupBy(col("customerid").alias("customer_id"))
        .agg(
            count("*").alias("owing_sessions"),
            *(
                total(when(in_bucket, amount_due)).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            total(amount_due).alias("due_total"),
        )
    )


def service_revenue(source: Tables) -> DataFrame:
    """Compute monthly usage, revenue and allocated billing for each service.

    Each session's bill is allocated evenly across its services.
    """
    facts_df = dated_facts(source).select("sessionid", "start_month", "amountbilled")
    # A session links to each service at most once, so the service count bounds the partition size.
    services_per_session = count("*").over(Window.partitionBy("sessionid"))
    return (
        source["session_services"]
        .join(source["services"], "serviceid")
        .join(facts_df, "sessionid")
        .withColumn(
            "share",
            amount_or_zero("amountbilled").cast("double") / services_per_session,
        )
        .groupBy(
            col("serviceid").alias("service_id"),
            "start_month",
            col("servicename").alias("service_name"),
        )
        .agg(
            count("*").alias("uses"),
            total("servicecost").alias("service_revenue"),
            F.sum("share").alias("allocated_billed"),
        )
    )


def _get_paid_payments(source: Tables) -> DataFrame:
    return source["payments"].filter(is_paid("paymentstatus"))
