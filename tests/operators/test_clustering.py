import numpy as np
from pyspark.sql.functions import col

from starloom.operators.clustering import as_point, fit_centroids
from starloom.runtime.scratch import materialise


def make_weighted_points(frame, rows):
    df = frame(rows, "x double, y double, count long")
    return df.select(as_point([col("x"), col("y")]).alias("point"), "count")


def test_centroids_are_weighted_means_regardless_of_partition_count(frame):
    rng = np.random.default_rng(0)
    clusters = [rng.normal(mean, 1, (100, 2)) for mean in (0, 100, 200)]
    weights = rng.integers(1, 9, 100)
    points = make_weighted_points(
        frame,
        [(*point, w) for cluster in clusters for point, w in zip(cluster, weights)],
    )
    serial, parallel = (
        fit_centroids(materialise(points.repartition(n)), 2, 3, passes=9)
        for n in (1, 5)
    )
    assert np.array_equal(serial, parallel)
    assert np.allclose(
        np.sort(serial, axis=0),
        [np.average(cluster, 0, weights) for cluster in clusters],
    )


def test_uses_points_as_centroids_when_fewer_points_than_clusters(frame):
    points = make_weighted_points(frame, [(1.0, 2.0, 5), (3.0, 4.0, 1)])
    assert sorted(fit_centroids(points, 2, 5, passes=9).tolist()) == [[1, 2], [3, 4]]
    assert fit_centroids(points.limit(0), 2, 5, passes=9).tolist() == [[0, 0]]
