"""Process raw CSV downloads into daily, weekly and monthly rollups with audit reports."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.localtime import LOCAL_ZONE, REPORT_YEAR
from hazeline.operators.audit import audit_by_day
from hazeline.operators.rollups import (
    DAILY_COLUMNS,
    merge_days,
    monthly_table,
    weekly_table,
)
from hazeline.plans.quality.audit import build_audit_documents
from hazeline.rules import STANDARD_LIMITS, Limits, build_feeds
from hazeline.session import map_concurrently, run_concurrently
from hazeline.sources.exports import round_for_export, write_json_reports, write_rollup
from hazeline.sources.raw_csv import load_lines, read_downloads


def publish(
    readings: dict[str, DataFrame],
    output_dir: str,
    year: int,
    zone: str,
    limits: Limits,
) -> tuple[list[DataFrame], DataFrame]:
    """Write `daily`, `weekly`, `monthly` and `reports` under `output_dir` from each dataset's readings.

    The readings are cleaned and aggregated once, and all tables and reports derive from the resulting daily statistics.
    Returns the daily statistics per feed and the merged daily table.
    """
    feeds = build_feeds(limits, zone)
    spark = readings[feeds[0].dataset].sparkSession
    daily_stats = map_concurrently(
        spark,
        lambda feed: checkpointed(audit_by_day(readings[feed.dataset], feed, year)),
        feeds,
    )
    daily = checkpointed(merge_days(*daily_stats))
    run_concurrently(
        spark,
        lambda: write_json_reports(
            build_audit_documents(daily_stats, daily, feeds, year),
            f"{output_dir}/reports",
        ),
        lambda: write_rollup(daily, output_dir, "daily", zone),
        lambda: write_rollup(weekly_table(daily), output_dir, "weekly", zone),
        lambda: write_rollup(monthly_table(daily), output_dir, "monthly", zone),
    )
    return daily_stats, daily


def process_files(
    files: DataFrame, output_dir: str, year: int, zone: str, limits: Limits
) -> DataFrame:
    """Parse files into `loaded` under `output_dir`, `publish` their readings and return the unrounded daily table."""
    _, daily = publish(
        load_lines(files, f"{output_dir}/loaded"), output_dir, year, zone, limits
    )
    return daily.select(*DAILY_COLUMNS)


def process_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Run the main job: load raw CSV files, validate, repair, aggregate and impute, then export per station.

    Writes CSV to `daily`, `weekly` and `monthly`, JSON rule summaries and impact reports to `reports`, and the parsed
    and rejected lines to `loaded`. Returns the daily table as written, rounded to two decimals.
    """
    job_dir = resolve_job_dir(spark, output_dir, "process_raw_files")
    return round_for_export(
        process_files(read_downloads(spark, data_dir), job_dir, year, zone, limits)
    )
