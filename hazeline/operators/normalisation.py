"""Weather normalisation of hourly PM2.5.

An additive model of log PM2.5 is fitted per station, with a linear spline for each current and trailing weather
measure, plus terms for hour of day, day type and long-term trend. The temporal terms are a proxy for human activity.
They keep effects such as rush hours from being attributed to the weather, and are not removed from the result.

Readings are aggregated hourly first, so each station has at most 8,784 rows per year at any reporting frequency.
"""

import numpy as np
from pyspark.sql import DataFrame

from hazeline.frames import ColumnArrays, map_groups, union_all
from hazeline.functions.localtime import hour_start, local_hour, time_bucket
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import to_columns
from hazeline.operators.periods import with_day_type
from hazeline.schema import READING_KEY, STATION_KEY, WEATHER_MEASURES

_AVERAGED_MEASURES = ("temp", "wspd", "pres", "prcp")

# Weather has a lagged effect on air quality, so each (measure, window hours) pair adds a trailing mean feature.
_TRAILING_WINDOWS = (("prcp", 4), ("prcp", 18), ("wspd", 6), ("wspd", 24), ("pres", 24))

_KNOT_QUANTILES = (0.005, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97, 0.995)

# At most one trend knot per year. A more flexible trend would attribute seasonal weather to human activity.
_TREND_KNOT_HOURS = 366 * 24

# Shrinks poorly supported coefficients towards 0, so stations with little data get minimal adjustment.
_RIDGE_PENALTY = 1.0


def _build_linear_spline_basis(
    values: np.ndarray, knots: np.ndarray
) -> list[np.ndarray]:
    """Return one hat function per knot. Their weighted sum is piecewise linear, and constant beyond the outer knots."""
    return [np.interp(values, knots, unit_vector) for unit_vector in np.eye(len(knots))]


def _centre_features(features: list[np.ndarray]) -> np.ndarray:
    """Stack the features as mean-centred rows. Missing values are imputed with the mean, so they have no effect."""
    matrix = np.vstack(features, dtype=float)
    is_present = ~np.isnan(matrix)
    means = matrix.sum(axis=1, where=is_present) / np.maximum(is_present.sum(axis=1), 1)
    return np.where(is_present, matrix - means[:, None], 0)


def _build_weather_features(station: ColumnArrays) -> np.ndarray:
    measures = {name: station[name] for name in _AVERAGED_MEASURES} | {
        "prcp": np.log1p(station["prcp"])
    }
    trailing_means = (
        station[f"{name}_{window_hours}h"] for name, window_hours in _TRAILING_WINDOWS
    )
    east, north = station["east"], station["north"]
    features = [east, north, east * north, east * east]
    for values in (*measures.values(), *trailing_means):
        if not np.isnan(values).all():
            features += _build_linear_spline_basis(
                values, np.unique(np.nanquantile(values, _KNOT_QUANTILES))
            )
    return _centre_features(features)


def _build_temporal_features(station: ColumnArrays) -> np.ndarray:
    hours = station["hour"]
    trend = _build_linear_spline_basis(
        hours, np.arange(hours[0], hours[-1] + _TREND_KNOT_HOURS, _TREND_KNOT_HOURS)
    )
    return _centre_features(
        [
            *trend,
            station["local_hour"] == np.arange(24)[:, None],
            station["weekend"],
            station["holiday"],
        ]
    )


def _estimate_weather_factors(unsorted: ColumnArrays) -> ColumnArrays:
    sort_indices = np.argsort(unsorted["hour"])
    station = {name: column[sort_indices] for name, column in unsorted.items()}
    weather_features = _build_weather_features(station)
    features = np.vstack([weather_features, _build_temporal_features(station)])
    (target,) = _centre_features([np.log1p(station["pm2_5"])])
    weights = np.linalg.solve(
        features @ features.T + _RIDGE_PENALTY * np.eye(len(features)),
        features @ target,
    )
    factors = np.exp(weights[: len(weather_features)] @ weather_features)
    residuals = target - weights @ features
    is_weather_missing = np.isnan(
        [station[name] for name in (*_AVERAGED_MEASURES, "prcp_4h")]
    ).all(axis=0)
    r_squared = 1 - residuals.var() / target.var() if np.ptp(target) else np.nan
    return {
        "hour": station["hour"],
        "pm2_5": station["pm2_5"],
        "weather_factor": np.where(
            is_weather_missing, np.nan, factors / factors.mean()
        ),
        "explained_share": np.full(len(factors), r_squared),
    }


def _trailing_mean_sql(measure: str, window_hours: int) -> str:
    value_sql = "log1p(prcp)" if measure == "prcp" else measure
    window_spec = f"PARTITION BY station_id ORDER BY hour RANGE BETWEEN {window_hours} PRECEDING AND 1 PRECEDING"
    return f"{round_stable(f'avg({value_sql}) OVER ({window_spec})', 6)} AS {measure}_{window_hours}h"


def normalise_for_weather(
    pm_df: DataFrame, weather_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Return mean PM2.5, `weather_factor` and their ratio for each station and hour with valid PM2.5.

    A factor of 1.2 means that the hour's weather raised PM2.5 by 20% relative to the station's average weather. The
    factor and `normalised_pm2_5` are null if both the hour's weather and recent precipitation are missing. Trailing
    means include hours without PM2.5 readings. `explained_share` is the R-squared of the station's model.
    """
    hourly_df = (
        union_all([pm_df, weather_df.select(*READING_KEY, *WEATHER_MEASURES)])
        .selectExpr("*", f"{time_bucket()} AS hour")
        .repartition("station_id", "hour")
        .groupBy("station_id", "hour")
        .agg(
            *to_columns(
                *(f"avg({name}) AS {name}" for name in ("pm2_5", *_AVERAGED_MEASURES)),
                "avg(sin(radians(wdir))) FILTER (WHERE wspd > 0) AS east",
                "avg(cos(radians(wdir))) FILTER (WHERE wspd > 0) AS north",
            )
        )
        .selectExpr(
            "*",
            *(
                _trailing_mean_sql(name, window_hours)
                for name, window_hours in _TRAILING_WINDOWS
            ),
        )
        .filter("pm2_5 IS NOT NULL")
    )
    calendar_exprs = (
        f"{local_hour()} AS local_hour",
        "day_type = 'weekend' AS weekend",
        "day_type = 'holiday' AS holiday",
    )
    obs_time_expr = f"{hour_start('hour')} AS obs_time"
    features_df = with_day_type(
        hourly_df.selectExpr("*", obs_time_expr), holidays_df
    ).selectExpr(*hourly_df.columns, *calendar_exprs)
    schema = "hour BIGINT, pm2_5 DOUBLE, weather_factor DOUBLE, explained_share DOUBLE"
    factors_df = map_groups(features_df, STATION_KEY, _estimate_weather_factors, schema)
    normalised_expr = "pm2_5 / weather_factor AS normalised_pm2_5"
    return factors_df.selectExpr(
        "station_id",
        obs_time_expr,
        "pm2_5",
        "weather_factor",
        normalised_expr,
        "explained_share",
    )
