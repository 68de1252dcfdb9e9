"""Per-group least-squares regression that scales in both group count and group size.

Spark aggregates each group to its means and covariances. This leaves one small linear system per group, solved in
batches on the executors. Each model is a row with an `intercept` and an array of `slopes`.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from hazeline.frames import ColumnArrays, map_groups
from hazeline.functions.sql import array_of, to_columns, total

# Eigenvalues of the feature correlation matrix below this threshold indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-10


def compute_moments(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return per-group `samples` and `means`, `lows`, `highs` and `covariances` arrays for the features and target.

    In each row, these inputs must be all non-null, or all null to exclude the row. Covariances are centred to preserve
    precision for large, nearly constant features such as pressure. `extra_aggs` are additional aliased aggregates.
    """
    columns = [*features, target]
    covariance_exprs = (
        f"covar_pop({left}, {right})"
        for i, left in enumerate(columns)
        for right in columns[i:]
    )
    agg_cols = to_columns(
        f"count({target}) AS samples",
        f"{array_of(f'avg({column})' for column in columns)} AS means",
        f"{array_of(f'min({column})' for column in columns)} AS lows",
        f"{array_of(f'max({column})' for column in columns)} AS highs",
        f"{array_of(covariance_exprs)} AS covariances",
        *extra_aggs,
    )
    return df.groupBy(*keys).agg(*agg_cols).where("samples > 0")


def _solve_min_norm_slopes(
    samples: pd.Series, lows: pd.Series, highs: pd.Series, covariances: pd.Series
) -> pd.Series:
    """Solve a batch of normal equations, returning the minimum-norm solution for rank-deficient systems."""
    has_variance = np.stack(lows) < np.stack(highs)
    num_groups, num_columns = has_variance.shape
    cov_matrix = np.zeros((num_groups, num_columns, num_columns))
    row_idx, col_idx = np.triu_indices(num_columns)
    cov_matrix[:, row_idx, col_idx] = cov_matrix[:, col_idx, row_idx] = np.nan_to_num(
        np.stack(covariances), posinf=0, neginf=0
    )
    cov_matrix *= has_variance[:, :, None] & has_variance[:, None, :]
    feature_cov = cov_matrix[:, :-1, :-1]
    target_cov = cov_matrix[:, :-1, -1:]

    # Determine rank from the correlation matrix so that it is independent of feature scale.
    scale = np.sqrt(np.diagonal(feature_cov, axis1=1, axis2=2))[:, :, None]
    scale = np.where(scale > 0, scale, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        feature_cov / scale / scale.transpose(0, 2, 1)
    )
    is_identifiable = (eigenvalues > _COLLINEARITY_TOLERANCE) & (
        np.arange(num_columns - 1, 0, -1) < samples.to_numpy()[:, None]
    )
    eigenvectors = eigenvectors / scale
    inv_eigenvalues = np.divide(
        1, eigenvalues, out=np.zeros_like(eigenvalues), where=is_identifiable
    )[:, :, None]
    slopes = eigenvectors @ (
        inv_eigenvalues * (eigenvectors.transpose(0, 2, 1) @ target_cov)
    )

    # Project out the null-space component to get the minimum-norm solution.
    null_space = eigenvectors * ~is_identifiable[:, None, :]
    slopes -= null_space @ (np.linalg.pinv(null_space) @ slopes)
    return pd.Series(list(np.where(has_variance[:, :-1], slopes[:, :, 0], 0.0)))


def fit_from_moments(moments_df: DataFrame) -> DataFrame:
    """Add `slopes`, `intercept` and `r_squared` to the output of `compute_moments`. Constant features get slope 0."""
    solve_slopes_udf = pandas_udf(_solve_min_norm_slopes, ArrayType(DoubleType()))
    solved_df = moments_df.withColumn(
        "slopes", solve_slopes_udf("samples", "lows", "highs", "covariances")
    )

    def slopes_dot_product_sql(term: str) -> str:
        return f"aggregate(transform(slopes, (slope, i) -> slope * {term}), 0D, (so_far, term) -> so_far + term)"

    # Each feature's covariance with the target is the last entry of its row in the flattened upper triangle.
    explained_variance = slopes_dot_product_sql(
        "covariances[int((i + 1) * (2 * size(slopes) + 2 - i) / 2) - 1]"
    )
    target_has_variance = "element_at(lows, -1) < element_at(highs, -1)"
    return solved_df.selectExpr(
        "*",
        f"element_at(means, -1) - {slopes_dot_product_sql('means[i]')} AS intercept",
        f"if({target_has_variance}, try_divide({explained_variance}, element_at(covariances, -1)), NULL) AS r_squared",
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return `samples` and the minimum-norm least-squares model for each group. Input rows must be complete."""
    return fit_from_moments(compute_moments(df, keys, features, target)).select(
        *keys, "samples", "intercept", "slopes"
    )


def _combine_leave_one_out(combine: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """For each row, reduce all other rows using prefix and suffix scans. Requires at least two rows."""
    prefix = combine.accumulate(rows)
    suffix = combine.accumulate(rows[::-1])[::-1]
    return np.vstack([suffix[1], combine(prefix[:-2], suffix[2:]), prefix[-2]])


def _pool_other_folds(folds: ColumnArrays) -> ColumnArrays | None:
    """Replace each fold's moments with the pooled moments of all other folds."""
    samples = folds["samples"][:, None]
    if len(samples) == 1:
        return None
    means, lows, highs, covariances = (
        np.stack(folds[name]) for name in ("means", "lows", "highs", "covariances")
    )
    row_idx, col_idx = np.triu_indices(means.shape[1])
    centre = np.median(means, axis=0)
    train_samples = samples.sum() - samples
    offsets = means - centre
    pooled_offsets = _combine_leave_one_out(np.add, samples * offsets) / train_samples
    second_moments = (
        _combine_leave_one_out(
            np.add, samples * (covariances + offsets[:, row_idx] * offsets[:, col_idx])
        )
        / train_samples
    )
    return folds | {
        "samples": train_samples[:, 0],
        "means": list(centre + pooled_offsets),
        "lows": list(_combine_leave_one_out(np.minimum, lows)),
        "highs": list(_combine_leave_one_out(np.maximum, highs)),
        "covariances": list(
            second_moments - pooled_offsets[:, row_idx] * pooled_offsets[:, col_idx]
        ),
    }


def fit_leave_one_fold_out(
    df: DataFrame,
    keys: Sequence[str],
    fold_col: str,
    features: Sequence[str],
    target: str,
) -> DataFrame:
    """For each group and fold, return the model, `samples` and `target_mean` computed from the remaining folds.

    The input is scanned once. The held-out fold's moments are excluded from the sum rather than subtracted from the
    total, so extreme values in that fold cannot cause precision loss in its model.
    """
    fold_moments_df = compute_moments(df, [*keys, fold_col], features, target)
    train_moments_df = map_groups(
        fold_moments_df,
        keys,
        _pool_other_folds,
        fold_moments_df.drop(*keys).schema.simpleString(),
    )
    output_exprs = (
        *keys,
        fold_col,
        "samples",
        "intercept",
        "slopes",
        "element_at(means, -1) AS target_mean",
    )
    return fit_from_moments(train_moments_df).selectExpr(*output_exprs)


def prediction_sql(features: Sequence[str]) -> str:
    """Return SQL for the predicted value of a row that has been joined to its model."""
    return total(
        ["intercept", *(f"slopes[{i}] * {name}" for i, name in enumerate(features))]
    )


def linear_fit_aggregates(target: str, feature: str) -> list[str]:
    """Return SQL aggregates for the least-squares `slope` and `intercept`, both null if the feature is constant."""
    has_variance = f"min({feature}) < max({feature})"
    return [
        f"if({has_variance}, regr_{coef}({target}, {feature}), NULL) AS {coef}"
        for coef in ("slope", "intercept")
    ]
