"""Predict non-payment risk and customer return probability."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    hour,
    isnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from starloom.functions.columns import all_not_null
from starloom.functions.money import is_paid
from starloom.functions.times import date_of
from starloom.operators.groups import join_groups
from starloom.plans.learning.fitting import fit_logistic_regression
from starloom.runtime.scratch import materialise, materialise_with_metrics

# Session count at which a customer's own unpaid rate and the global prior have equal weight.
PRIOR_SESSIONS = 8

HOURS_PER_BAND = 2
RECENT_DAYS = 90


def predict_unpaid_risk(
    sessions: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Score the closed, billed sessions on or after ``cutoff`` with their non-payment ``risk``.

    The model is trained on earlier sessions, using the billed amount, time of day and customer's
    payment history as features. ``unpaid`` is the actual outcome and is never used for scoring.
    """
    paid_sessions = (
        payments.filter(is_paid("paymentstatus")).select("sessionid").distinct()
    )
    is_training = col("training")
    is_unpaid = col("unpaid")
    labelled, metrics = materialise_with_metrics(
        sessions.filter(
            all_not_null("starttime", "endtime") & (col("amountbilled") > 0)
        )
        .join(paid_sessions.withColumn("paid", lit(True)), "sessionid", "left")
        .select(
            "sessionid",
            "customerid",
            col("amountbilled").cast("double").alias("bill"),
            hour("starttime").alias("hour"),
            (date_of("starttime") < cutoff).alias("training"),
            isnull("paid").alias("unpaid"),
        ),
        rate=(count_if(is_training & is_unpaid) + 1) / (count_if(is_training) + 2),
    )
    customer_stats = (
        labelled.filter(is_training & all_not_null("customerid"))
        .groupBy("customerid")
        .agg(count("*").alias("visits"), count_if(is_unpaid).alias("defaults"))
    )
    examples = join_groups(labelled, customer_stats, ["customerid"], "left")

    # Leave each training session out of its own customer's history to avoid target leakage.
    visits = zeroifnull(col("visits") - is_training.cast("int"))
    defaults = zeroifnull(col("defaults") - (is_training & is_unpaid).cast("int"))
    unpaid_rate = (defaults + PRIOR_SESSIONS * metrics["rate"]) / (
        visits + PRIOR_SESSIONS
    )
    hour_band = floor(col("hour") / HOURS_PER_BAND)
    one_hot_bands = [hour_band == band for band in range(24 // HOURS_PER_BAND)]
    features = [log("bill"), log(unpaid_rate / (1 - unpaid_rate)), *one_hot_bands]

    baseline_risk = _scale_to_unit_interval(col("bill"))
    risk = fit_logistic_regression(
        examples.filter(is_training), features, is_unpaid, fallback=baseline_risk
    )
    return examples.filter(~is_training).select(
        "sessionid", "unpaid", risk.alias("risk")
    )


def predict_return_probability(
    sessions: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Predict each customer's ``chance`` of a visit within ``horizon_days`` from ``cutoff``.

    The model is trained as of one horizon earlier, so all training labels are known by the
    cutoff. ``returned`` is the actual outcome and is never used for scoring.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    days_ago = datediff("asked_on", date_of("starttime"))
    past_session_age = when(days_ago > 0, days_ago)
    customer_stats = materialise(
        sessions.filter(all_not_null("customerid", "starttime"))
        .withColumn("asked_on", explode(lit([training_cutoff, cutoff])))
        .groupBy("customerid", "asked_on")
        .agg(
            count(past_session_age).alias("past_sessions"),
            count_if(past_session_age <= RECENT_DAYS).alias("recent_sessions"),
            F.min(past_session_age).alias("recency_days"),
            F.max(past_session_age).alias("tenure_days"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter("past_sessions > 0")
    )
    scaled_recency = col("recency_days") / horizon_days
    count_columns = ("past_sessions", "recent_sessions", "recency_days", "tenure_days")
    probability = fit_logistic_regression(
        customer_stats.filter(col("asked_on") == training_cutoff),
        [scaled_recency, *map(log1p, count_columns)],
        col("returned"),
        fallback=1 - _scale_to_unit_interval(scaled_recency),
    )
    return customer_stats.filter(col("asked_on") == cutoff).select(
        "customerid",
        "past_sessions",
        "recency_days",
        "returned",
        probability.alias("chance"),
    )


def _scale_to_unit_interval(value: Column) -> Column:
    """Map a positive ``value`` to the range 0 to 1, preserving order."""
    return value / (value + 1)
