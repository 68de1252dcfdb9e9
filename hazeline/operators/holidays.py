"""Estimate counterfactual holiday PM2.5 with a weather model trained on non-holiday days."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hazeline.functions.sql import to_columns, literal
from hazeline.operators.regression import fit_least_squares, prediction_sql
from hazeline.schema import DAY_KEY, STATION_KEY

TARGET = "pm2_5_mean"

# Maps each weather feature to the name of its coefficient column.
COEFFICIENT_COLUMNS = {
    "precipitation_sum": "rain_coefficient",
    "wind_speed_mean": "wind_coefficient",
    "temperature_mean": "temperature_coefficient",
    "air_pressure": "pressure_coefficient",
}
FEATURES = tuple(COEFFICIENT_COLUMNS)
COEFFICIENT_EXPRS = tuple(
    f"slopes[{index}] AS {name}"
    for index, name in enumerate(COEFFICIENT_COLUMNS.values())
)
PREDICTION_EXPR = prediction_sql(FEATURES)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period can't end on {self.last}, before it starts on {self.first}"
            )

    def covers(self, date_col: str = "obs_date") -> str:
        """Return a SQL predicate that is true when `date_col` is within the period."""
        return f"({date_col} >= {literal(self.first)} AND {date_col} <= {literal(self.last)})"


# The 2024 Lunar New Year holiday and the month that contains it.
HOLIDAY_PERIOD = Period(date(2024, 2, 8), date(2024, 2, 14))
ANALYSIS_PERIOD = Period(date(2024, 2, 1), date(2024, 2, 29))


def filter_complete_days(daily: DataFrame) -> DataFrame:
    """Return the days on which PM2.5 and all weather features are non-null."""
    return daily.select(*DAY_KEY, *FEATURES, TARGET).dropna()


def filter_training_days(
    daily: DataFrame, holiday_period: Period = HOLIDAY_PERIOD
) -> DataFrame:
    """Return the complete days outside the holiday period."""
    return filter_complete_days(daily).filter(f"NOT {holiday_period.covers()}")


def fit_station_models(training_days: DataFrame) -> DataFrame:
    """Fit a linear regression of PM2.5 on the weather features for each station."""
    return fit_least_squares(training_days, STATION_KEY, FEATURES, TARGET)


def predict_counterfactual(
    daily: DataFrame,
    holiday_period: Period = HOLIDAY_PERIOD,
    analysis_period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Return each station's coefficients with `actual` and `predicted` PM2.5 for every complete day in either period.

    A station that has a model but no such day gets one row with a null date.
    """
    scoring_days = filter_complete_days(daily).filter(
        f"{holiday_period.covers()} OR {analysis_period.covers()}"
    )
    joined = fit_station_models(filter_training_days(daily, holiday_period)).join(
        scoring_days, "station_id", "left"
    )
    return joined.selectExpr(
        *DAY_KEY,
        "samples AS train_days",
        *COEFFICIENT_EXPRS,
        f"{holiday_period.covers()} AS is_holiday",
        f"{analysis_period.covers()} AS is_analysed",
        f"{TARGET} AS actual",
        f"{PREDICTION_EXPR} AS predicted",
    )


def select_analysis_series(predictions: DataFrame) -> DataFrame:
    """Select the days of the analysis period from the output of `predict_counterfactual`."""
    return predictions.filter("is_analysed").select(
        *DAY_KEY, "is_holiday", "actual", "predicted"
    )


def compute_holiday_effects(predictions: DataFrame) -> DataFrame:
    """Compute each station's model error and holiday effect (predicted minus actual) from `predict_counterfactual`.

    Non-holiday days in the analysis period are also training days, so `mae` is mostly an in-sample error.
    """
    return predictions.groupBy("station_id", "train_days", "rain_coefficient").agg(
        *to_columns(
            "count_if(is_analysed) AS analysis_days",
            "avg(abs(predicted - actual)) FILTER (WHERE is_analysed) AS mae",
            "count_if(is_holiday) AS holiday_days",
            "avg(predicted - actual) FILTER (WHERE is_holiday) AS holiday_effect",
        )
    )
