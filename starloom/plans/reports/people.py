"""Monthly staff and customer reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from starloom.functions.money import TOTAL_TYPE, total
from starloom.functions.times import month_number
from starloom.operators.frames import Tables
from starloom.operators.ordered import rank_within
from starloom.plans.facts import dated_facts
from starloom.runtime.scratch import materialise


def monthly_staff_performance(source: Tables) -> DataFrame:
    """Compute each staff member's monthly revenue, rank within role and month-over-month change."""
    monthly_df = materialise(_aggregate_monthly(source, "staffid", "staffrole"))
    previous_month_window = (
        Window.partitionBy("staffid")
        .orderBy(month_number("start_month"))
        .rangeBetween(-1, -1)
    )
    billed_change = col("billed") - F.max("billed").over(previous_month_window)
    ranked_df = rank_within(
        monthly_df, ["start_month", "staffrole"], -col("billed"), "role_rank"
    )
    return ranked_df.select(
        col("staffid").alias("staff_id"),
        "start_month",
        col("staffrole").alias("staff_role"),
        "sessions",
        "billed",
        "role_rank",
        billed_change.cast(TOTAL_TYPE).alias("billed_change"),
    )


def top_customers(source: Tables, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue per month and table type, breaking ties by lowest id.

    Spark applies the per-group limit before the shuffle, so no task sorts an entire group.
    """
    rank_window = Window.partitionBy("start_month", "tabletypeid").orderBy(
        desc("billed"), "customerid"
    )
    return (
        _aggregate_monthly(source, "tabletypeid", "customerid")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(source["customers"], "customerid")
        .selectExpr(
            "start_month",
            "tabletypeid",
            "place",
            "customerid AS customer_id",
            "customername AS customer_name",
            "sessions",
            "billed",
        )
    )


def cohort_retention(source: Tables) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first active month.

    The partitions of both windows hold at most one row per calendar month.
    """
    cohort_month = F.min("start_month").over(Window.partitionBy("customerid"))
    months_since = month_number("start_month") - month_number("cohort_month")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _aggregate_monthly(source, "customerid")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("billed").alias("billed"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "billed",
        )
    )


def _aggregate_monthly(source: Tables, *group_keys: str) -> DataFrame:
    grouped = dated_facts(source).groupBy("start_month", *group_keys)
    return grouped.agg(
        count("*").alias("sessions"), total("amountbilled").alias("billed")
    )
