"""Bootstrap confidence bands for each station's trend line.

Resampling happens in memory, since a station has at most one row per calendar day. Materializing the resamples as rows
would multiply the shuffle size by the number of resamples.
"""

import numpy as np
from pyspark.sql import DataFrame

from hazeline.frames import ColumnArrays, map_groups
from hazeline.schema import STATION_KEY

_DRAWS_PER_BATCH = 1_000_000
_BAND_SCHEMA = (
    "point_no INT, position DOUBLE, fitted DOUBLE, band_low DOUBLE, band_high DOUBLE"
)


def _bootstrap_means(
    terms: np.ndarray, resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the column means of `terms` for each bootstrap resample of its rows."""
    num_rows, means = len(terms), []
    max_batch_size = max(_DRAWS_PER_BATCH // num_rows, 1)
    for offset in range(0, resamples, max_batch_size):
        batch_size = min(max_batch_size, resamples - offset)
        draws = (
            rng.integers(num_rows, size=(batch_size, num_rows))
            + num_rows * np.arange(batch_size)[:, None]
        )
        draw_counts = np.bincount(draws.ravel(), minlength=draws.size).reshape(
            draws.shape
        )
        means.append(draw_counts @ terms / num_rows)
    return np.vstack(means)


def _evaluate_lines(grid: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Evaluate least-squares lines on `grid`, returning one column per line.

    Each row of `means` holds the means of x, y, x^2 and xy. Rows with near-zero variance in x are skipped.
    """
    x, y, xx, xy = means[means[:, 2] - means[:, 0] ** 2 > 1e-12 * means[:, 2]].T
    return y + (xy - x * y) / (xx - x * x) * (grid[:, None] - x)


def trend_band(
    daily: DataFrame,
    feature: str,
    target: str,
    min_distinct: int = 10,
    num_points: int = 100,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each station's least-squares line and percentile band at evenly spaced feature values (`position`).

    Stations with fewer than `min_distinct` distinct feature values are omitted. Resampling depends only on the seed,
    the station and its values, so the result is deterministic across reruns and task retries.
    """

    def compute_band(station: ColumnArrays) -> ColumnArrays | None:
        if len(np.unique(station[feature])) < max(min_distinct, 2):
            return None
        order = np.lexsort((station[target], station[feature]))
        centre = np.median(station[feature])
        x = station[feature][order] - centre
        y = station[target][order]
        terms = np.column_stack([x, y, x * x, x * y])
        grid = np.linspace(station[feature].min(), station[feature].max(), num_points)
        rng = np.random.default_rng([seed, int(station["station_id"][0]) % 2**64])
        lines = _evaluate_lines(grid - centre, _bootstrap_means(terms, resamples, rng))
        low, high = np.quantile(
            lines,
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            axis=1,
            overwrite_input=True,
        )
        fitted = _evaluate_lines(grid - centre, terms.mean(axis=0, keepdims=True))[:, 0]
        return {
            "point_no": np.arange(num_points),
            "position": grid,
            "fitted": fitted,
            "band_low": low,
            "band_high": high,
        }

    return map_groups(
        daily.select("station_id", feature, target),
        STATION_KEY,
        compute_band,
        _BAND_SCHEMA,
    )
