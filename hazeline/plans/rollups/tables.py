"""From the stored hourly readings to daily, weekly and monthly tables."""

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.localtime import (
    LOCAL_ZONE,
    LOCAL_ZONE_NAME,
    date_in_zone,
    day_start,
    hours_between,
)
from hazeline.functions.sql import to_columns, literal
from hazeline.operators.cleaning import clean_readings, select_valid_values
from hazeline.operators.rollups import (
    DAILY_COLUMNS,
    densify_days,
    compute_daily_statistics,
    merge_days,
    monthly_table,
    weekly_table,
)
from hazeline.rules import (
    STANDARD_LIMITS,
    WEATHER,
    Feed,
    Limits,
    build_air_feed,
    build_feeds,
    build_weather_feed,
)
from hazeline.sources.exports import write_rollup
from hazeline.sources.tables import read_readings, read_table


def _load_daily_statistics(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return compute_daily_statistics(
        clean_readings(read_readings(spark, data_dir, feed), feed), feed
    )


def _load_daily_table(
    spark: SparkSession, data_dir: str, zone: str, limits: Limits
) -> DataFrame:
    return merge_days(
        *(
            _load_daily_statistics(spark, data_dir, feed)
            for feed in build_feeds(limits, zone)
        )
    ).select(*DAILY_COLUMNS)


def _export_rollup(
    table: DataFrame, output_dir: str | None, grain: str, zone: str
) -> DataFrame:
    stored = checkpointed(table)
    write_rollup(
        stored,
        resolve_job_dir(table.sparkSession, output_dir, f"build_{grain}_table"),
        grain,
        zone,
    )
    return stored


def daily_weather_stats(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Roll clean weather readings up to every day of each station's span, before any filling."""
    return densify_days(
        _load_daily_statistics(spark, data_dir, build_weather_feed(zone=zone))
    )


def daily_air_stats(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Roll clean air-quality readings up to every day of each station's span, before any filling."""
    return densify_days(
        _load_daily_statistics(spark, data_dir, build_air_feed(zone=zone))
    )


def build_daily_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Clean both feeds, roll them up to days, fill the gaps and merge them.

    Writes rounded CSV per station to `daily`; the returned values are unrounded.
    """
    return _export_rollup(
        _load_daily_table(spark, data_dir, zone, limits), output_dir, "daily", zone
    )


def build_weekly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Roll the daily table up to weekly pressure level and variability, with the flags behind each week.

    Writes rounded CSV per station to `weekly`; the returned values are unrounded.
    """
    return _export_rollup(
        weekly_table(_load_daily_table(spark, data_dir, zone, limits)),
        output_dir,
        "weekly",
        zone,
    )


def build_monthly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Roll the daily table up to monthly temperature, rain, wind, PM2.5, day counts and the PM2.5 index.

    Writes rounded CSV per station to `monthly`; the returned values are unrounded.
    """
    return _export_rollup(
        monthly_table(_load_daily_table(spark, data_dir, zone, limits)),
        output_dir,
        "monthly",
        zone,
    )


def daily_in_report_zone(
    spark: SparkSession, data_dir: str, fallback_zone: str = LOCAL_ZONE_NAME
) -> DataFrame:
    """Average valid temperatures over the days of each station's own time zone, giving each day's true length.

    A station whose zone is absent or no IANA name uses `fallback_zone`.
    """
    # Spark alone would also take offsets and abbreviations; Python alone might name a zone that the JVM lacks.
    is_iana_name = (
        f"report_zone IN ({', '.join(map(literal, sorted(available_timezones())))})"
    )
    is_known_to_spark = (
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, report_zone) IS NOT NULL"
    )
    zones = read_table(spark, data_dir, "stations").filter(
        f"{is_iana_name} AND {is_known_to_spark}"
    )
    day_hours = hours_between(
        day_start("obs_date", "zone_used"),
        day_start("date_add(obs_date, 1)", "zone_used"),
    )
    return (
        select_valid_values(read_readings(spark, data_dir, WEATHER), WEATHER, "temp")
        .join(zones, "station_id", "left")
        .selectExpr(
            "*", f"coalesce(report_zone, {literal(fallback_zone)}) AS zone_used"
        )
        .groupBy(
            "station_id",
            *to_columns(f"{date_in_zone('obs_time', 'zone_used')} AS obs_date"),
            "zone_used",
        )
        .agg(*to_columns("count(*) AS readings", "avg(temp) AS temperature_mean"))
        .selectExpr(
            "station_id",
            "obs_date",
            "zone_used",
            f"{day_hours} AS day_hours",
            "readings",
            "temperature_mean",
        )
    )
