"""Purge, sample, link and match the customers in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.customers.histories import (
    publish_consistent_subset,
    purge_inactive_histories,
)
from starloom.plans.customers.linking import link_accounts
from starloom.plans.customers.matching import match_customers
from starloom.sources.inputs import read_export, read_snapshot
from starloom.sources.store import Store


def purge_inactive_customers(
    spark: SparkSession, data_dir: str, inactive_since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Write the tables without long-inactive customers and report what was purged for each."""
    store = Store.fresh(spark, "purged")
    return purge_inactive_histories(
        read_snapshot(spark, data_dir), store, inactive_since
    )


def sample_consistent_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of customers with their full histories and return their row counts."""
    return publish_consistent_subset(
        read_snapshot(spark, data_dir), Store.fresh(spark, "subset")
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to the master account for the same person."""
    return link_accounts(read_snapshot(spark, data_dir)["customers"])


def match_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer in the export to the most likely existing account."""
    accounts = read_snapshot(spark, data_dir)["customers"]
    return match_customers(read_export(spark, data_dir), accounts)
