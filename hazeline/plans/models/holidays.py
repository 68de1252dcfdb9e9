"""Estimate the effect of holidays on PM2.5, controlling for weather. A positive effect means cleaner air."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import to_columns
from hazeline.operators.holidays import (
    ANALYSIS_PERIOD,
    HOLIDAY_PERIOD,
    PREDICTION_EXPR,
    TARGET,
    Period,
    select_analysis_series,
    filter_complete_days,
    predict_counterfactual,
    compute_holiday_effects,
    fit_station_models,
    filter_training_days,
)
from hazeline.schema import DAY_KEY
from hazeline.sources.exports import write_csv
from hazeline.sources.tables import read_archive, read_holiday_dates


def analyse_holiday(
    daily: DataFrame, job_dir: str, holiday: Period, analysis: Period
) -> DataFrame:
    """Write the analysis period's predicted and actual PM2.5 to `series`, and return each station's holiday effect."""
    predictions = checkpointed(predict_counterfactual(daily, holiday, analysis))
    write_csv(
        select_analysis_series(predictions).orderBy(*DAY_KEY), f"{job_dir}/series"
    )
    return compute_holiday_effects(predictions)


def holiday_effect_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holiday: Period = HOLIDAY_PERIOD,
    analysis: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Fit a per-station model of PM2.5 on weather using non-holiday days, and estimate the holiday effect.

    Writes the analysis period's predicted and actual values to `series`, sorted by station and date.
    """
    job_dir = resolve_job_dir(spark, output_dir, "holiday_effect_analysis")
    return analyse_holiday(read_archive(spark, data_dir), job_dir, holiday, analysis)


def holiday_counterfactual(
    spark: SparkSession,
    data_dir: str,
    holiday: Period = HOLIDAY_PERIOD,
    analysis: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Return the weather-only PM2.5 prediction and the observed value for each day of the analysis period."""
    return select_analysis_series(
        predict_counterfactual(read_archive(spark, data_dir), holiday, analysis)
    )


def holiday_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each calendar holiday at each station, training only on non-holiday days."""
    complete_days = filter_complete_days(read_archive(spark, data_dir))
    holiday_dates = read_holiday_dates(spark, data_dir)
    return (
        complete_days.join(holiday_dates, "obs_date")
        .join(
            fit_station_models(
                complete_days.join(holiday_dates, "obs_date", "left_anti")
            ),
            "station_id",
        )
        .groupBy("station_id", "holiday_id", "holiday_name")
        .agg(
            *to_columns(
                "count(*) AS holiday_days",
                f"avg({TARGET}) AS actual_mean",
                f"avg({PREDICTION_EXPR}) AS predicted_mean",
            )
        )
        .selectExpr("*", "predicted_mean - actual_mean AS holiday_effect")
    )


def holiday_placebo_test(
    spark: SparkSession,
    data_dir: str,
    holiday: Period = HOLIDAY_PERIOD,
    min_train_days: int = 30,
) -> DataFrame:
    """Compute an empirical p-value for each station's holiday effect by comparing it with all placebo weeks.

    A placebo week is any run of consecutive training days as long as the holiday, scored with the same model.
    """
    daily = read_archive(spark, data_dir)
    models = fit_station_models(filter_training_days(daily, holiday)).filter(
        f"samples >= {min_train_days}"
    )
    window_days = (holiday.last - holiday.first).days + 1
    rolling_window = f"OVER (PARTITION BY station_id ORDER BY day_no RANGE {window_days - 1} PRECEDING)"
    is_at_least_observed = (
        f"{round_stable('placebo_effect', 6)} >= {round_stable('holiday_effect', 6)}"
    )
    return (
        filter_complete_days(daily)
        .join(models, "station_id")
        .selectExpr(
            "station_id",
            "unix_date(obs_date) AS day_no",
            f"{holiday.covers()} AS is_holiday",
            f"{PREDICTION_EXPR} - {TARGET} AS effect",
        )
        .selectExpr(
            "station_id",
            "avg(if(is_holiday, effect, NULL)) OVER (PARTITION BY station_id) AS holiday_effect",
            f"if(count_if(NOT is_holiday) {rolling_window} = {window_days}, avg(effect) {rolling_window}, NULL) AS placebo_effect",
        )
        .filter("holiday_effect IS NOT NULL")
        .groupBy("station_id", "holiday_effect")
        .agg(
            *to_columns(
                "count(placebo_effect) AS placebo_weeks",
                f"count_if({is_at_least_observed}) AS weeks_as_large",
            )
        )
        .selectExpr("*", "(weeks_as_large + 1) / (placebo_weeks + 1) AS p_value")
    )
