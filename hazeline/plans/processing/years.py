"""Publish each calendar year independently to its own partition of the output directory."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import escape_glob, resolve_job_dir, glob_paths
from hazeline.frames import union_all
from hazeline.functions.localtime import LOCAL_ZONE, local_date, year_hours
from hazeline.functions.sql import to_columns
from hazeline.operators.audit import rule_summary
from hazeline.operators.rollups import monthly_table, weekly_table
from hazeline.plans.processing.files import publish
from hazeline.rules import MISSING_HOUR_RULE_ID, STANDARD_LIMITS, Limits, build_feeds
from hazeline.session import map_concurrently
from hazeline.sources.exports import write_table
from hazeline.sources.tables import union_feed_results, read_readings

_CATALOGUE_SCHEMA = (
    "station_id BIGINT, obs_year INT, daily_rows BIGINT, weekly_rows BIGINT, monthly_rows BIGINT, gap_hours BIGINT, "
    "filled_cells BIGINT, polluted_days BIGINT, pm2_5_baseline DOUBLE"
)
_MAX_CONCURRENT_YEARS = 3


def _publish_year(
    spark: SparkSession,
    data_dir: str,
    year_dir: str,
    year: int,
    zone: str,
    limits: Limits,
) -> None:
    feeds = build_feeds(limits, zone)
    hours = year_hours(year, zone)
    # Filter on the raw column so that predicate pushdown skips the files and row groups of other years.
    year_filter = f"obs_time >= timestamp_seconds({hours.start}) AND obs_time < timestamp_seconds({hours.stop})"
    readings = {
        feed.dataset: read_readings(spark, data_dir, feed).filter(year_filter)
        for feed in feeds
    }
    daily_stats, daily = publish(readings, year_dir, year, zone, limits)
    gaps = (
        rule_summary(stats, feed, year).filter(f"rule_id = '{MISSING_HOUR_RULE_ID}'")
        for stats, feed in zip(daily_stats, feeds)
    )
    rollups = [
        daily.select("station_id", "obs_date", "weather_filled", "air_filled"),
        weekly_table(daily).select("station_id", "week_end"),
        monthly_table(daily).select(
            "station_id", "month_start", "polluted_days_count", "pm2_5_mean"
        ),
    ]
    metrics = to_columns(
        f"{year} AS obs_year",
        "count(obs_date) AS daily_rows",
        "count(week_end) AS weekly_rows",
        "count(month_start) AS monthly_rows",
        "sum(hit_count) AS gap_hours",
        "sum(coalesce(weather_filled, 0) + coalesce(air_filled, 0)) AS filled_cells",
        "sum(polluted_days_count) AS polluted_days",
        "avg(pm2_5_mean) AS pm2_5_baseline",
    )
    write_table(
        union_all([*rollups, *gaps]).groupBy("station_id").agg(*metrics),
        f"{year_dir}/catalogue",
    )


def publish_yearly_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (),
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Process each local calendar year independently, partition the output by year and return the catalogue.

    Processes the given `years`, or by default every year with readings. Each `year=<n>` directory holds `daily`,
    `weekly`, `monthly` and `reports`, and is overwritten when that year is rerun. Imputation, weekly rollups and the
    index never use data from other years. The catalogue has one row per station and year in the output directory,
    including years from earlier runs.
    """
    job_dir = resolve_job_dir(spark, output_dir, "publish_yearly_outputs")
    if not years:
        reading_years = union_feed_results(
            spark, data_dir, lambda readings, _: readings
        ).selectExpr(f"year({local_date(zone=zone)})")
        years = [year for (year,) in reading_years.distinct().collect()]
    for batch in batched(sorted(set(years)), _MAX_CONCURRENT_YEARS):
        map_concurrently(
            spark,
            lambda year: _publish_year(
                spark, data_dir, f"{job_dir}/year={year}", year, zone, limits
            ),
            batch,
        )
    success_markers = glob_paths(
        spark, f"{escape_glob(job_dir)}/year=*/catalogue/_SUCCESS"
    )
    return spark.read.schema(_CATALOGUE_SCHEMA).parquet(
        *(escape_glob(marker.removesuffix("/_SUCCESS")) for marker in success_markers)
    )
