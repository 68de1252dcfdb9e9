"""Prediction jobs for days on or after a cutoff date, each evaluated against a naive baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir
from hazeline.functions.measures import percentage
from hazeline.operators.forecasting import (
    forecast_next_day,
    predict_pollution_probabilities,
)
from hazeline.sources.exports import write_csv, write_table
from hazeline.sources.tables import read_archive

CUTOFF = date(2024, 10, 1)


def _publish_predictions(
    predictions: DataFrame,
    job_dir: str,
    metric: str,
    model_error_expr: str,
    baseline_error_expr: str,
) -> DataFrame:
    written_predictions = write_table(predictions, f"{job_dir}/predictions")
    metrics = written_predictions.selectExpr(
        f"'{metric}' AS metric",
        "count(*) AS scored_days",
        f"avg({model_error_expr}) AS model_error",
        f"avg({baseline_error_expr}) AS baseline_error",
    )
    improvement_expr = f"{percentage('(baseline_error - model_error)', 'baseline_error')} AS improvement_percentage"
    write_csv(metrics.selectExpr("*", improvement_expr), f"{job_dir}/score")
    return written_predictions


def polluted_day_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a polluted-day classifier on weather features, and predict probabilities for days on or after the cutoff.

    Writes `predictions`, and writes the Brier scores of the model and of a base-rate baseline to `score`.
    """
    predictions = predict_pollution_probabilities(read_archive(spark, data_dir), cutoff)
    error_exprs = (
        f"pow({name} - int(polluted), 2)" for name in ("probability", "baseline")
    )
    job_dir = resolve_job_dir(spark, output_dir, "polluted_day_classifier")
    return _publish_predictions(predictions, job_dir, "brier_score", *error_exprs).drop(
        "baseline"
    )


def pm_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each station's PM2.5 one day ahead from its history and that day's weather.

    Writes `predictions`, and writes the mean absolute errors of the model and of a persistence (previous-day) baseline
    to `score`.
    """
    forecasts = forecast_next_day(read_archive(spark, data_dir), cutoff)
    job_dir = resolve_job_dir(spark, output_dir, "pm_next_day_forecast")
    return _publish_predictions(
        forecasts,
        job_dir,
        "mean_absolute_error",
        "abs(forecast - actual)",
        "abs(previous - actual)",
    )
