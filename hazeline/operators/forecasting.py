"""Forecast daily PM2.5 from a cut-off date onwards with a model trained on earlier days.

Weather and weekend effects on PM2.5 are multiplicative, so a single network-wide linear model is fitted to its
logarithm. Each station adds an offset that is shrunk towards 0 when its history is short and is 0 for a new station.
All parameters are estimated with two aggregations, without iterating over the data.
"""

import math
from datetime import date

from pyspark.sql import DataFrame

from hazeline.folders import checkpointed
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import literal, total
from hazeline.operators.holidays import FEATURES, TARGET
from hazeline.operators.regression import compute_moments, fit_from_moments
from hazeline.schema import DAY_KEY, POLLUTED_PM2_5

_PREDICTORS = {
    "wetness": "asinh(precipitation_sum)",
    "wind": "wind_speed_mean",
    "warmth": "temperature_mean",
    "pressure": "air_pressure",
    "saturday": "double(weekday(obs_date) = 5)",
    "sunday": "double(weekday(obs_date) = 6)",
}
_LOG_TARGET_EXPR = f"log1p(greatest({TARGET}, 0D))"

# Shrinkage strength: a station's offset gets half weight at this many training days.
_OFFSET_PRIOR_DAYS = 3

# A logistic curve with this slope approximates the standard normal CDF to within 0.01.
_PROBIT_SLOPE = 1.702

# Prevents exponentials from overflowing when a faulty weather value produces an extreme prediction.
_MAX_EXPONENT = 30


def predict_log_levels(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return each day that has PM2.5 with its predicted log level (`expected`) and residual (`surprise`).

    `complete` marks days with all weather features; missing features are mean-imputed on other days. `learning` marks
    the training set: complete days before the cut-off. If it is empty, every predicted level is 0.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    features_df = checkpointed(
        daily.filter(f"{TARGET} IS NOT NULL").selectExpr(
            *DAY_KEY,
            TARGET,
            f"{_LOG_TARGET_EXPR} AS level",
            f"{is_complete} AS complete",
            f"{is_complete} AND obs_date < {literal(cutoff)} AS learning",
            *(f"{expr} AS {name}" for name, expr in _PREDICTORS.items()),
        )
    )
    model = fit_from_moments(
        compute_moments(features_df.filter("learning"), [], list(_PREDICTORS), "level")
    ).first()
    network_prediction = "0D"
    if model:
        predictor_params = zip(
            _PREDICTORS, map(literal, model.slopes), map(literal, model.means)
        )
        terms = (
            f"{slope} * coalesce({name}, {mean})"
            for name, slope, mean in predictor_params
        )
        network_prediction = total([literal(model.intercept), *terms])
    station_window = "OVER (PARTITION BY station_id)"
    residual_sum = f"sum(if(learning, level - network, 0D)) {station_window}"
    station_offset = (
        f"{residual_sum} / (count_if(learning) {station_window} + {_OFFSET_PRIOR_DAYS})"
    )
    return (
        features_df.selectExpr("*", f"{network_prediction} AS network")
        .selectExpr("*", f"network + {station_offset} AS expected")
        .selectExpr(
            *DAY_KEY,
            TARGET,
            "complete",
            "learning",
            "expected",
            "level - expected AS surprise",
        )
    )


def predict_pollution_probabilities(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return the `polluted` label and its predicted `probability` for each complete day on or after the cut-off.

    The probability of exceeding the limit assumes normal residuals scaled by the training RMSE. `baseline` is the
    fraction of training days that were polluted. The result is empty if there is no training data.
    """
    predictions = predict_log_levels(daily, cutoff).selectExpr(
        "*", f"{TARGET} > {POLLUTED_PM2_5} AS polluted"
    )
    base_rate, rmse = (
        predictions.filter("learning")
        .selectExpr("avg(double(polluted))", "sqrt(avg(surprise * surprise))")
        .first()
    )
    logistic_slope = _PROBIT_SLOPE / max(rmse or 0, 1e-6)
    negative_logit = f"({literal(math.log1p(POLLUTED_PM2_5))} - expected) * {literal(logistic_slope)}"
    probability = round_stable(
        f"1 / (1 + exp(least({negative_logit}, {_MAX_EXPONENT})))", 6
    )
    return predictions.filter(
        f"complete AND NOT learning AND {base_rate is not None}"
    ).selectExpr(
        *DAY_KEY,
        "polluted",
        f"{probability} AS probability",
        f"{literal(base_rate or 0)} AS baseline",
    )


def forecast_next_day(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return `actual`, `previous` and `forecast` PM2.5 for each complete day on or after the cut-off.

    Days without PM2.5 for the previous day are excluded. The forecast adds the previous day's residual, scaled by an
    AR(1) coefficient, to the predicted log level. The coefficient defaults to 1 if it cannot be estimated.
    """
    station_window = "OVER (PARTITION BY station_id ORDER BY obs_date)"
    lagged = (
        predict_log_levels(daily, cutoff)
        .selectExpr(
            "*",
            f"datediff(obs_date, lag(obs_date) {station_window}) AS days_apart",
            f"lag({TARGET}) {station_window} AS previous",
            f"lag(surprise) {station_window} AS last_surprise",
        )
        .filter("complete AND days_apart = 1")
    )
    ar_coefficient_expr = "coalesce(try_divide(sum(surprise * last_surprise), sum(last_surprise * last_surprise)), 1D)"
    (ar_coefficient,) = (
        lagged.filter("learning")
        .selectExpr(f"greatest(least({ar_coefficient_expr}, 1D), 0D)")
        .first()
    )
    log_forecast = (
        f"least(expected + {literal(ar_coefficient)} * last_surprise, {_MAX_EXPONENT})"
    )
    forecast = round_stable(f"greatest(expm1({log_forecast}), 0D)", 6)
    holdout = lagged.filter("NOT learning")
    return holdout.selectExpr(
        *DAY_KEY, f"{TARGET} AS actual", "previous", f"{forecast} AS forecast"
    )
