"""Train and apply models on the operational snapshot in a data directory.

Each predictive model is trained only on data before its cutoff. The output includes the actual
outcome next to each prediction, so the model can be evaluated directly from the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.learning.forecast import forecast_demand
from starloom.plans.learning.predictions import (
    predict_return_probability,
    predict_unpaid_risk,
)
from starloom.plans.learning.segments import segment
from starloom.plans.learning.services import (
    find_frequent_bundles,
    recommend_unused_services,
)
from starloom.sources.inputs import read_snapshot


def predict_unpaid_sessions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict the non-payment risk of each recent session."""
    source = read_snapshot(spark, data_dir)
    return predict_unpaid_risk(source["sessions"], source["payments"], cutoff)


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 31)
) -> DataFrame:
    """Predict the probability that each customer returns within 60 days."""
    return predict_return_probability(
        read_snapshot(spark, data_dir)["sessions"], cutoff
    )


def forecast_daily_sessions(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 2, 1)
) -> DataFrame:
    """Forecast four weeks of daily demand per table type."""
    source = read_snapshot(spark, data_dir)
    return forecast_demand(source["sessions"], source["tables"], start_date)


def recommend_services(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend three previously unused services to each customer."""
    source = read_snapshot(spark, data_dir)
    return recommend_unused_services(
        source["sessions"], source["session_services"], cutoff
    )


def segment_customers(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment(read_snapshot(spark, data_dir)["sessions"], as_of_date)


def frequent_service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service bundles that occur in at least 0.5% of sessions with services."""
    return find_frequent_bundles(read_snapshot(spark, data_dir)["session_services"])
