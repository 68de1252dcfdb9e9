"""Outlier-robust regression using the Huber loss.

Fitting makes many passes over a station's data. With only one row per day, each group is small, so the rows are
shuffled once and each station is fitted in memory, in parallel with the others.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hazeline.frames import ColumnArrays, map_groups
from hazeline.schema import STATION_KEY

_CONVERGENCE_TOLERANCE = 1e-14


def _mean_huber_loss(residuals: np.ndarray, threshold: float) -> float:
    clipped = np.minimum(np.abs(residuals), threshold)
    return float(np.mean(clipped * (np.abs(residuals) - clipped / 2)))


def _minimise_huber(
    design_matrix: np.ndarray, target: np.ndarray, threshold: float
) -> np.ndarray:
    """Minimise the Huber loss from a least-squares start, taking the better of an IRLS or Newton step until convergence.

    Iteratively reweighted least squares (IRLS) always makes progress but slows down near the minimum. The Newton step
    reaches the minimum exactly once the outliers are correctly identified.
    """

    def solve_least_squares(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(matrix, values, rcond=1e-10)[0]

    def compute_loss(candidate: np.ndarray) -> float:
        return _mean_huber_loss(target - design_matrix @ candidate, threshold)

    coefs = solve_least_squares(design_matrix, target)
    while True:
        residuals = target - design_matrix @ coefs
        sqrt_weights = np.sqrt(threshold / np.maximum(np.abs(residuals), threshold))
        inliers = design_matrix[np.abs(residuals) <= threshold]
        irls_step = solve_least_squares(
            design_matrix * sqrt_weights[:, None], residuals * sqrt_weights
        )
        newton_step = solve_least_squares(
            inliers.T @ inliers,
            design_matrix.T @ np.clip(residuals, -threshold, threshold),
        )
        next_coefs = min(coefs + irls_step, coefs + newton_step, key=compute_loss)
        if not compute_loss(next_coefs) < compute_loss(coefs) * (
            1 - _CONVERGENCE_TOLERANCE
        ):
            return coefs
        coefs = next_coefs


def fit_huber(
    daily_df: DataFrame, features: Sequence[str], target: str, threshold: float
) -> DataFrame:
    """Fit a Huber regression per station on complete daily rows, returning `samples`, `mean_loss` and the model.

    The Huber loss is quadratic for residuals up to `threshold` and linear beyond it.
    """

    def fit_station(station: ColumnArrays) -> ColumnArrays:
        values = np.column_stack([station[name] for name in (*features, target)])[
            np.argsort(station["obs_date"])
        ]
        feature_values = values[:, :-1]
        target_values = values[:, -1]
        centre = np.median(feature_values, axis=0)
        value_range = np.ptp(feature_values, axis=0)
        scale = np.where(value_range > 0, value_range, 1)
        design_matrix = np.column_stack(
            [np.ones(len(feature_values)), (feature_values - centre) / scale]
        )
        coefs = _minimise_huber(design_matrix, target_values, threshold)
        slopes = coefs[1:] / scale
        return {
            "samples": [len(feature_values)],
            "mean_loss": [
                _mean_huber_loss(target_values - design_matrix @ coefs, threshold)
            ],
            "intercept": [coefs[0] - slopes @ centre],
            "slopes": [slopes],
        }

    schema = "samples BIGINT, mean_loss DOUBLE, intercept DOUBLE, slopes ARRAY<DOUBLE>"
    return map_groups(
        daily_df.select("station_id", "obs_date", *features, target),
        STATION_KEY,
        fit_station,
        schema,
    )
