"""Deterministic weighted k-means whose result does not depend on row order or partitioning.

MLlib samples initial centroids per partition, so its clusters vary with the number of tasks. Here
k-means++ sampling uses hashes of the points, and sums use exact decimals to be order-independent.

A point is a sparse vector: an array of ``axis`` and ``value`` pairs, where missing axes are 0.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    from_json,
    inline,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

_EXACT_DECIMAL_TYPE = "decimal(28,9)"


def as_point(values: Sequence[Column]) -> Column:
    return array(*(coordinate(lit(axis), value) for axis, value in enumerate(values)))


def coordinate(axis: Column, value: Column) -> Column:
    return struct(axis.alias("axis"), value.alias("value"))


def fit_centroids(
    points: DataFrame,
    num_dims: int,
    num_clusters: int,
    passes: int,
    tolerance: float = 1e-2,
) -> np.ndarray:
    """Fit centroids to a materialised table of distinct ``point`` values weighted by ``count``.

    Returns fewer than ``num_clusters`` centroids only if there are fewer points, and a single
    centroid at the origin for empty input. Each pass collects one value per centroid and dimension.
    """
    centroids = np.zeros((0, num_dims))
    while (
        len(centroids) < num_clusters
        and (sampled := _sample_next_centroid(points, centroids)) is not None
    ):
        centroids = np.vstack([centroids, sampled])
    if not len(centroids):
        return np.zeros((1, num_dims))
    # Append a dimension with constant value 1 so the same aggregation also sums the weights.
    coordinates = inline(array_append("point", coordinate(lit(num_dims), lit(1.0))))
    weighted_sum = F.sum((col("value") * col("count")).cast(_EXACT_DECIMAL_TYPE))
    for _ in range(passes):
        assigned_df = points.withColumn(
            "cluster", nearest_centroid(col("point"), centroids)
        )
        grouped = assigned_df.select("cluster", "count", coordinates).groupBy(
            "cluster", "axis"
        )
        sums = np.zeros((len(centroids), num_dims + 1))
        for cluster, axis, total in grouped.agg(weighted_sum).collect():
            sums[cluster, axis] = total
        weights, prev_centroids = sums[:, -1:], centroids
        centroids = np.divide(
            sums[:, :-1], weights, out=prev_centroids.copy(), where=weights > 0
        )
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() < tolerance:
            break
    return centroids


def nearest_centroid(point: Column, centroids: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centroid, breaking ties by lowest index."""
    return array_min(_squared_distances(point, centroids))["centre"]


def numeric_array_literal(values: np.ndarray) -> Column:
    """Encode a numeric array of any shape and size as a single literal."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)


def _squared_distances(point: Column, centroids: np.ndarray) -> Column:
    """Compute the squared distance to each centroid, iterating only over the point's stored axes."""
    squared_norms = numeric_array_literal((centroids**2).sum(axis=1))

    def compute_distance(centroid: Column, index: Column) -> Column:
        def add_term(acc: Column, coord: Column) -> Column:
            return acc + coord["value"] * (coord["value"] - 2 * centroid[coord["axis"]])

        squared_distance = aggregate(point, squared_norms[index], add_term)
        return struct(squared_distance.alias("squared"), index.alias("centre"))

    return transform(numeric_array_literal(centroids), compute_distance)


def _sample_next_centroid(
    points: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Sample a point, weighted by its count times its squared distance to the nearest centroid."""
    min_sq_distance = (
        array_min(_squared_distances(col("point"), centroids))["squared"]
        if len(centroids)
        else lit(1)
    )
    uniform = (
        shiftrightunsigned(xxhash64("point", lit(len(centroids))), 11) + 1
    ) / 2.0**53
    sampling_key = struct(-log(uniform) / (col("gap") * col("count")), "point")
    sampled = (
        points.withColumn("gap", min_sq_distance)
        .filter("gap > 1e-12")
        .agg(F.min(sampling_key))
        .first()[0]
    )
    if sampled is None:
        return None
    centroid = np.zeros(centroids.shape[1])
    for axis, value in sampled.point:
        centroid[axis] = value
    return centroid
