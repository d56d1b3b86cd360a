"""Fit MLlib models reproducibly while keeping training iterations cheap."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from starloom.runtime.scratch import materialise_with_metrics


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label`` as an expression.

    Features should vary on at least a unit scale, as they are rounded to one decimal place for
    training. Identical examples are aggregated into one weighted row, so every example contributes
    while the training set stays bounded in size. Returns ``fallback`` unless both classes occur.
    """
    binned_features = array(
        *(F.round(feature.cast("double"), 1) for feature in features)
    )
    bin_counts = examples.groupBy(
        binned_features.alias("cell"), label.cast("double").alias("label")
    ).count()
    bin_counts, metrics = materialise_with_metrics(
        bin_counts, both=F.min("label") < F.max("label")
    )
    if not metrics["both"]:
        return fallback
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        bin_counts.withColumn("features", array_to_vector(col("cell")))
    )
    # Round the coefficients to remove noise caused by floating-point summation order.
    terms = (
        feature.cast("double") * round(float(coefficient), 5)
        for feature, coefficient in zip(
            features, model.coefficients.toArray(), strict=True
        )
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 5)))))
