"""K-means clustering of low-dimensional features in a few passes over the data.

A single k-means run often converges to a poor local optimum, and every iteration scans all rows. Spark therefore
first aggregates the rows into a bounded-size histogram, on which restarts are cheap. Only the best result is refined
on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hazeline.functions.measures import round_stable
from hazeline.functions.sql import array_of, to_columns, literal, total

# Histogram cells get wider with distance from the mean. Four features give at most 17**4 cells.
_CELLS_PER_STDDEV = 3
_MAX_CELL_INDEX = 8
_MAX_FEATURES = 4

_NUM_RESTARTS = 20
_CONVERGENCE_TOLERANCE = 0.01

Centroids = list[list[float]]


def _standardise_features(
    df: DataFrame, features: Sequence[str], scaled_cols: Sequence[str]
) -> DataFrame:
    stats_exprs = (
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in features
    )
    z_scores = (
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(features, df.selectExpr(*stats_exprs).first())
    )
    return df.selectExpr(
        "*", *(f"{z_score} AS {name}" for z_score, name in zip(z_scores, scaled_cols))
    )


def _centroid_expr(scaled_cols: Sequence[str]) -> str:
    return array_of(round_stable(f"avg({name})") for name in scaled_cols)


def _build_histogram(
    points: DataFrame, scaled_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    cell_exprs = (
        f"greatest(-{_MAX_CELL_INDEX}, least({_MAX_CELL_INDEX}, floor(asinh({name}) * {_CELLS_PER_STDDEV})))"
        for name in scaled_cols
    )
    histogram = points.groupBy(*to_columns(*cell_exprs)).agg(
        *to_columns(f"{_centroid_expr(scaled_cols)} AS centre", "count(*) AS size")
    )
    cells = sorted(histogram.select("centre", "size").collect())
    return np.array([cell.centre for cell in cells]), np.array(
        [cell.size for cell in cells]
    )


def _run_weighted_kmeans(
    cells: np.ndarray, counts: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids = []
    sampling_weights = counts
    min_sq_distances = np.inf
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(cells - centroids[-1]).sum(axis=1)
        )
        sampling_weights = counts * min_sq_distances
    centroids = np.array(centroids)
    cost = np.inf
    sq_norms = np.square(cells).sum(axis=1)
    while True:
        sq_distances = (
            sq_norms
            - 2 * centroids @ cells.T
            + np.square(centroids).sum(axis=1)[:, None]
        )
        previous_cost = cost
        cost = max(counts @ sq_distances.min(axis=0), 0)
        if cost >= previous_cost * (1 - 1e-5):
            return cost, centroids
        weights = (
            sq_distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
        ) * counts
        weights = weights[weights.any(axis=1)]
        centroids = weights @ cells / weights.sum(axis=1, keepdims=True)


def _squared_distances(scaled_cols: Sequence[str], centroids: Centroids) -> str:
    def squared_diff_expr(name: str, value: float) -> str:
        return f"({name} - {literal(value)}) * ({name} - {literal(value)})"

    return array_of(
        total(map(squared_diff_expr, scaled_cols, centroid)) for centroid in centroids
    )


def _assign_nearest_centroid(
    points: DataFrame, scaled_cols: Sequence[str], centroids: Centroids, output_col: str
) -> DataFrame:
    with_distances = points.selectExpr(
        "*", f"{_squared_distances(scaled_cols, centroids)} AS squares"
    )
    return with_distances.selectExpr(
        *points.columns,
        f"int(array_position(squares, array_min(squares)) - 1) AS {output_col}",
    )


def _find_farthest_point(
    points: DataFrame, scaled_cols: Sequence[str], centroids: Centroids
) -> list[float] | None:
    distances = points.selectExpr(
        f"array_min({_squared_distances(scaled_cols, centroids)}) AS gap",
        f"{array_of(scaled_cols)} AS point",
    )
    farthest = (
        distances.filter("gap > 1e-16")
        .orderBy(["gap", "point"], ascending=False)
        .first()
    )
    return farthest and farthest.point


def _compute_centroids(
    points: DataFrame, scaled_cols: Sequence[str], centroids: Centroids
) -> Centroids:
    """Return the mean of the points assigned to each centroid, in centroid order. Empty clusters are dropped."""
    clusters = _assign_nearest_centroid(
        points, scaled_cols, centroids, "cluster"
    ).groupBy("cluster")
    return [
        mean
        for _, mean in sorted(
            clusters.agg(*to_columns(_centroid_expr(scaled_cols))).collect()
        )
    ]


def _reassigned_fraction(
    points: DataFrame,
    scaled_cols: Sequence[str],
    old_centroids: Centroids,
    new_centroids: Centroids,
) -> float:
    assignments = _assign_nearest_centroid(
        _assign_nearest_centroid(points, scaled_cols, old_centroids, "old_cluster"),
        scaled_cols,
        new_centroids,
        "new_cluster",
    )
    return assignments.selectExpr("avg(double(old_cluster != new_cluster))").first()[0]


def _refine_centroids(
    points: DataFrame, scaled_cols: Sequence[str], centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm on all rows until the fraction of reassigned rows is within tolerance.

    Returns the centroids used to assign the rows and the means of the resulting clusters.
    """
    while True:
        means = _compute_centroids(points, scaled_cols, centroids)
        if len(means) < k and (
            farthest_point := _find_farthest_point(points, scaled_cols, means)
        ):
            centroids = [*means, farthest_point]
        elif (
            len(means) < len(centroids)
            or _reassigned_fraction(points, scaled_cols, centroids, means)
            > _CONVERGENCE_TOLERANCE
        ):
            centroids = means
        else:
            return centroids, means


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Add each row's `cluster` and its `distance` to the cluster mean in standardised feature space.

    Features must be non-null. The input is scanned several times, so pass a written or checkpointed table.
    """
    if len(features) > _MAX_FEATURES:
        raise ValueError(
            f"The histogram stays small for up to {_MAX_FEATURES} features, not {len(features)}"
        )
    scaled_cols = [f"{name}_score" for name in features]
    points = _standardise_features(df, features, scaled_cols)
    cells, counts = _build_histogram(points, scaled_cols)
    if not len(cells):
        return df.selectExpr("*", "int(NULL) AS cluster", "double(NULL) AS distance")
    runs = (
        _run_weighted_kmeans(cells, counts, k, seed + restart)
        for restart in range(_NUM_RESTARTS)
    )
    _, best_centroids = min(runs, key=lambda run: run[0])
    centroids, means = _refine_centroids(
        points, scaled_cols, sorted(best_centroids.tolist()), k
    )
    distance_expr = (
        f"sqrt({_squared_distances(scaled_cols, means)}[cluster]) AS distance"
    )
    return _assign_nearest_centroid(
        points, scaled_cols, centroids, "cluster"
    ).selectExpr(*df.columns, "cluster", distance_expr)
