"""Reporting queries over the operational snapshot in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.reports import people, revenue, usage
from starloom.sources.inputs import read_snapshot


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year, month and table type, with subtotals."""
    return revenue.rollup(read_snapshot(spark, data_dir))


def billed_vs_paid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed and paid amounts per day, with the running balance."""
    return revenue.daily_balance(read_snapshot(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Return each customer's outstanding balance, bucketed by session age."""
    return revenue.receivables(read_snapshot(spark, data_dir), as_of_date)


def service_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage and revenue for each service."""
    return revenue.service_revenue(read_snapshot(spark, data_dir))


def staff_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staff within their role by monthly revenue."""
    return people.monthly_staff_performance(read_snapshot(spark, data_dir))


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each table type and month."""
    return people.top_customers(read_snapshot(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time customers."""
    return people.cohort_retention(read_snapshot(spark, data_dir))


def table_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupied time and peak concurrent sessions for each playing table."""
    return usage.daily_occupancy(read_snapshot(spark, data_dir)["sessions"])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over a rolling 30-day window, per day and table type."""
    return usage.active_customers(read_snapshot(spark, data_dir))


def approx_bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the billed amount per table type and month."""
    return usage.bill_percentiles(read_snapshot(spark, data_dir))
