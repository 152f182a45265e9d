"""Segment signed offers by their stage durations using k-means clustering.

As in Spark's own k-means, initial centroids are chosen from a bounded-size summary and then refined
by iterating over the full dataset. Here the summary is a grid rather than a sample, which makes the
result independent of row order and partitioning and keeps restarts cheap.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    log1p,
    struct,
)

from offertrail.functions.times import whole_seconds_between
from offertrail.lifecycle import DEFAULT_SEED, STAGE_TRANSITIONS
from offertrail.scale.workspace import checkpoint

_WAIT_TRANSITIONS = dict(
    zip(("send_seconds", "view_seconds", "sign_seconds"), STAGE_TRANSITIONS)
)
_FEATURE_COLUMNS = [f"log_{name}" for name in _WAIT_TRANSITIONS]
_CELLS_PER_AXIS = 32
_RESTARTS = 16
_MAX_PASSES = 100
_CONVERGENCE_THRESHOLD = 0.99


def offer_pace_segments(
    offers: DataFrame, segments: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a ``segment`` to each offer that was created, sent, viewed and signed in that order.

    Offers are clustered on the logarithms of their three wait times. Segment 1 is the largest.
    """
    for from_stage, to_stage in _WAIT_TRANSITIONS.values():
        offers = offers.filter(col(from_stage.column) < col(to_stage.column))
    waits = {
        name: whole_seconds_between(a.column, b.column)
        for name, (a, b) in _WAIT_TRANSITIONS.items()
    }
    offer_waits = checkpoint(offers.withColumns(waits).select("offer_id", *waits))
    points = offer_waits.withColumns(dict(zip(_FEATURE_COLUMNS, map(log1p, waits))))

    cells, weights = _aggregate_grid_cells(points)
    if len(cells) == 0:
        return points.select("offer_id", *waits, lit(1).alias("segment"))
    rng = np.random.default_rng(seed)
    initialisations = [
        _weighted_kmeans(cells, weights, segments, rng) for _ in range(_RESTARTS)
    ]
    best_init = min(
        initialisations,
        key=lambda centroids: weights
        @ _squared_distances(cells, centroids).min(axis=1),
    )
    centroids, sizes = _refine_centroids(points, best_init, segments)

    size_ranks = np.argsort(np.argsort(-sizes, kind="stable")) + 1
    segment = get(lit(size_ranks.tolist()), _nearest_centroid(centroids)["index"])
    return points.select("offer_id", *waits, segment.alias("segment"))


def _centroid() -> Column:
    # Round to remove floating-point noise that depends on summation order.
    return array(*(F.round(avg(feature), 11) for feature in _FEATURE_COLUMNS))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and ``index``."""
    distances = [
        sum(
            (col(feature) - value) ** 2
            for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    structs = [
        struct(distance.alias("gap"), lit(i).alias("index"))
        for i, distance in enumerate(distances)
    ]
    return array_min(array(*structs))


def _aggregate_grid_cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bin the points into a grid and return the mean and point count of each non-empty cell."""
    extent = points.agg(
        greatest(*(F.max(feature) - F.min(feature) for feature in _FEATURE_COLUMNS))
    ).first()[0]
    cell_width = (extent or 1.0) / _CELLS_PER_AXIS
    cells = points.groupBy(
        *(floor(col(feature) / cell_width) for feature in _FEATURE_COLUMNS)
    )
    rows = sorted(
        cells.agg(_centroid().alias("mean"), count("*").alias("size")).collect()
    )
    return np.array([row.mean for row in rows]), np.array(
        [row.size for row in rows], dtype=float
    )


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centroids) ** 2).sum(axis=2)


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means on the grid cells with k-means++ initialisation."""
    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=1)

    labels = None
    for _ in range(_MAX_PASSES):
        previous_labels = labels
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points until nearly all cluster assignments are stable.

    Returns the centroids and cluster sizes. While fewer than ``num_clusters`` clusters are
    non-empty, the point farthest from its centroid becomes a new centroid.
    """
    # Each pass assigns points to the new centroids and also counts the unchanged assignments.
    previous_result, is_unchanged = None, lit(False)
    for _ in range(_MAX_PASSES):
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        cluster_stats = assigned.groupBy("nearest.index").agg(
            count("*").alias("size"),
            _centroid().alias("mean"),
            greatest(
                *(F.max(feature) > F.min(feature) for feature in _FEATURE_COLUMNS)
            ).alias("is_mixed"),
            count_if(is_unchanged).alias("settled"),
        )
        cluster_ids, sizes, means, is_splittable, num_unchanged = map(
            np.array, zip(*sorted(cluster_stats.collect()))
        )
        if num_unchanged.sum() >= _CONVERGENCE_THRESHOLD * sizes.sum():
            return previous_result
        if len(cluster_ids) < num_clusters and is_splittable.any():
            splittable = assigned.filter(
                col("nearest.index").isin(cluster_ids[is_splittable].tolist())
            )
            farthest = (
                splittable.orderBy(desc("nearest.gap"), *_FEATURE_COLUMNS)
                .select(*_FEATURE_COLUMNS)
                .first()
            )
            centroids = np.vstack([means, farthest])
            is_unchanged = lit(False)
            continue
        previous_result = centroids[cluster_ids], sizes
        centroids, is_unchanged = means, _nearest_centroid(centroids[cluster_ids])[
            "index"
        ] == col("nearest.index")
    raise ArithmeticError(f"The pace segments did not settle in {_MAX_PASSES} passes.")
