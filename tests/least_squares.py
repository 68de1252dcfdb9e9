"""NumPy reference implementation of the weather regression, fitted one station at a time."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd

from hazeline.operators.holidays import FEATURES, TARGET


def filter_complete_days(daily_df: pd.DataFrame) -> pd.DataFrame:
    """Drop days with a missing feature or PM2.5 value, and flag the holiday and analysis periods."""
    days_df = daily_df.dropna(subset=[*FEATURES, TARGET]).sort_values("obs_date")
    return days_df.assign(
        is_holiday=days_df.obs_date.between(date(2024, 2, 8), date(2024, 2, 14)),
        is_analysed=days_df.obs_date.between(date(2024, 2, 1), date(2024, 2, 29)),
    )


def fit(days_df: pd.DataFrame) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least-squares coefficients."""
    features = days_df[list(FEATURES)].to_numpy()
    target = days_df[TARGET].to_numpy()
    shifted = features - features[0]
    coefficients = np.linalg.lstsq(
        shifted - shifted.mean(axis=0), target - target.mean(), rcond=1e-10
    )[0]
    return np.array(
        [target.mean() - coefficients @ features.mean(axis=0), *coefficients]
    )


def score(days_df: pd.DataFrame, model: np.ndarray) -> pd.DataFrame:
    """Add the model's prediction and its error (`excess`, predicted minus actual)."""
    predicted = model[0] + days_df[list(FEATURES)].to_numpy() @ model[1:]
    return days_df.assign(predicted=predicted, excess=predicted - days_df[TARGET])


def iter_scored_stations(
    days_df: pd.DataFrame,
) -> Iterator[tuple[int, np.ndarray, pd.DataFrame]]:
    """Yield the ID, model and scored days of each station that has at least one non-holiday day."""
    for station_id, station_df in days_df.groupby("station_id"):
        if not station_df.is_holiday.all():
            model = fit(station_df[~station_df.is_holiday])
            yield station_id, model, score(station_df, model)


def expected_holiday_effects(days_df: pd.DataFrame) -> pd.DataFrame:
    """Compute the expected output of the holiday analysis."""
    return pd.DataFrame(
        {
            "station_id": station_id,
            "train_days": (~scored_df.is_holiday).sum(),
            "rain_coefficient": model[1],
            "analysis_days": scored_df.is_analysed.sum(),
            "mae": scored_df.excess[scored_df.is_analysed].abs().mean(),
            "holiday_days": scored_df.is_holiday.sum(),
            "holiday_effect": scored_df.excess[scored_df.is_holiday].mean(),
        }
        for station_id, model, scored_df in iter_scored_stations(days_df)
    )
