"""Standalone report merging, chart data and holiday analysis jobs for externally delivered files.

For these jobs, `data_dir` is the input directory itself. `station_id` is the default for files whose path has no
station ID.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import (
    MissingInput,
    checkpointed,
    exists,
    resolve_job_dir,
    materialize,
)
from hazeline.operators.charts import unpivot_charts
from hazeline.operators.holidays import ANALYSIS_PERIOD, HOLIDAY_PERIOD, Period
from hazeline.operators.repeats import deduplicate
from hazeline.operators.rollups import monthly_table
from hazeline.plans.charts.datasets import write_charts
from hazeline.plans.models.holidays import analyse_holiday
from hazeline.plans.reports.merged import merge_reports
from hazeline.schema import DAILY_MEASURES, DAY_KEY
from hazeline.sources.deliveries import read_delivered_days, read_delivered_reports
from hazeline.sources.exports import write_csv, write_table


def _use_existing_data(spark: SparkSession, stage: str, data_dir: str) -> str:
    if not exists(spark, data_dir):
        raise MissingInput(stage, data_dir)
    return data_dir


def _select_valid_days(lines: DataFrame, job_dir: str) -> DataFrame:
    """Return the first valid line per station and day, and write the rejected files and lines to `skipped`."""
    materialized = materialize(lines)
    write_csv(
        materialized.filter("reason IS NOT NULL").select(
            "station_id", "file_path", "line_no", "reason"
        ),
        f"{job_dir}/skipped",
    )
    days = deduplicate(
        materialized.filter("reason IS NULL").drop("file_path", "reason"),
        DAY_KEY,
        ("file_id", "line_no"),
    )
    return checkpointed(days.select(*DAY_KEY, *DAILY_MEASURES))


def merge_delivered_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station_id: int = 0,
) -> DataFrame:
    """Merge a plain folder of JSON reports, such as `reports/qa_summary_weather_general.json`, into one per run.

    Writes CSV per run, sorted by id, to `merged`, and the unusable files with their reasons to `skipped`.
    """
    files = read_delivered_reports(
        spark, _use_existing_data(spark, "report", data_dir), station_id
    )
    return merge_reports(
        files, resolve_job_dir(spark, output_dir, "merge_delivered_reports")
    )


def chart_delivered_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station_id: int = 0,
) -> DataFrame:
    """Build all five chart datasets from a directory of daily CSV files and return them as one long-format table.

    Writes one table per chart, and the rejected files and lines with their reasons to `skipped`.
    """
    lines = read_delivered_days(
        spark, _use_existing_data(spark, "chart", data_dir), station_id
    )
    job_dir = resolve_job_dir(spark, output_dir, "chart_delivered_days")
    daily = _select_valid_days(lines, job_dir)
    return unpivot_charts(write_charts(daily, monthly_table(daily), job_dir))


def analyse_delivered_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station_id: int = 0,
    holiday: Period = HOLIDAY_PERIOD,
    analysis: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Estimate the holiday effect on PM2.5 from a directory of daily CSV files.

    Writes `series` and `effects`, and the rejected files and lines with their reasons to `skipped`.
    """
    lines = read_delivered_days(
        spark, _use_existing_data(spark, "analyse", data_dir), station_id
    )
    job_dir = resolve_job_dir(spark, output_dir, "analyse_delivered_days")
    return write_table(
        analyse_holiday(_select_valid_days(lines, job_dir), job_dir, holiday, analysis),
        f"{job_dir}/effects",
    )
