"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starloom.functions.columns import all_not_null
from starloom.functions.money import total
from starloom.functions.times import date_of
from starloom.operators.clustering import as_point, fit_centroids, nearest_centroid
from starloom.runtime.scratch import materialise, materialise_with_metrics


def segment(sessions: DataFrame, as_of_date: date, num_segments: int = 5) -> DataFrame:
    """Compute each customer's RFM metrics before ``as_of_date`` and assign a k-means ``segment``.

    Segment 1 has the most valuable customers: recent, frequent and high-spending.
    """
    features = {
        "recency": col("recency_days").cast("double"),
        "frequency": log1p("sessions"),
        "spend": log1p(greatest("billed", lit(0))),
    }
    customers, metrics = materialise_with_metrics(
        sessions.filter(
            all_not_null("customerid") & (date_of("starttime") < as_of_date)
        )
        .groupBy("customerid")
        .agg(
            datediff(lit(as_of_date), date_of(F.max("starttime"))).alias(
                "recency_days"
            ),
            count("*").alias("sessions"),
            total("amountbilled").alias("billed"),
        ),
        **{
            f"{name}_mean": F.round(avg(feature), 9)
            for name, feature in features.items()
        },
        **{
            f"{name}_spread": F.round(stddev_pop(feature), 9)
            for name, feature in features.items()
        },
    )

    def standardise(name: str) -> Column:
        mean = metrics[f"{name}_mean"]
        stddev = metrics[f"{name}_spread"]
        return (features[name] - mean) / stddev if stddev else lit(0.0)

    point = as_point([standardise(name) for name in features])
    point_counts = materialise(customers.groupBy(point.alias("point")).count())
    centroids = fit_centroids(point_counts, len(features), num_segments, passes=40)
    ranked_centroids = centroids[np.argsort(centroids @ [1, -1, -1], kind="stable")]
    return customers.withColumn(
        "segment", nearest_centroid(point, ranked_centroids) + 1
    )
