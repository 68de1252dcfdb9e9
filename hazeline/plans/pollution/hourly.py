"""Pollution analyses based on the cleaned hourly readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.localtime import (
    hour_start,
    local_date,
    local_hour,
    add_hours,
    time_bucket,
)
from hazeline.functions.measures import percentage, round_stable, wind_sector
from hazeline.functions.sql import to_columns
from hazeline.operators.cleaning import clean_readings, select_valid_values
from hazeline.operators.periods import with_day_type
from hazeline.operators.quantiles import compute_exact_quantiles
from hazeline.operators.rain import merge_rain_events, extract_rain_spans
from hazeline.operators.sequences import join_as_of
from hazeline.rules import AIR, WEATHER, Feed
from hazeline.schema import POLLUTED_PM2_5, READING_KEY
from hazeline.sources.tables import read_holiday_dates, read_readings


def _load_clean_readings(
    spark: SparkSession, data_dir: str, feed: Feed, *measures: str
) -> DataFrame:
    return clean_readings(read_readings(spark, data_dir, feed), feed).select(
        *READING_KEY, *measures
    )


def _load_valid_values(
    spark: SparkSession, data_dir: str, feed: Feed, measure: str
) -> DataFrame:
    return select_valid_values(read_readings(spark, data_dir, feed), feed, measure)


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by station and wind sector. Calm readings have no wind direction and are excluded."""
    wind = _load_clean_readings(spark, data_dir, WEATHER, "wspd", "wdir").filter(
        "wspd > 0 AND wdir IS NOT NULL"
    )
    return (
        wind.join(_load_valid_values(spark, data_dir, AIR, "pm2_5"), READING_KEY)
        .groupBy("station_id", *to_columns(f"{wind_sector('wdir')} AS sector"))
        .agg(
            *to_columns(
                "count(*) AS readings",
                f"count_if(pm2_5 > {POLLUTED_PM2_5}) AS polluted_readings",
                "avg(pm2_5) AS pm2_5_mean",
                "sum(pm2_5) AS burden",
            )
        )
        .selectExpr(
            "*",
            f"{percentage('burden', 'sum(burden) OVER (PARTITION BY station_id)')} AS load_percentage",
        )
        .drop("burden")
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by station, day type (workday, weekend or holiday) and local hour."""
    return (
        with_day_type(
            _load_valid_values(spark, data_dir, AIR, "pm2_5"),
            read_holiday_dates(spark, data_dir),
        )
        .groupBy("station_id", "day_type", *to_columns(f"{local_hour()} AS local_hour"))
        .agg(
            *to_columns(
                "count(*) AS readings",
                "avg(pm2_5) AS pm2_5_mean",
                "max(pm2_5) AS pm2_5_max",
            )
        )
    )


def air_with_latest_weather(
    spark: SparkSession, data_dir: str, max_age_hours: int = 3
) -> DataFrame:
    """As-of join each cleaned air reading to its station's latest cleaned weather, at most `max_age_hours` old."""
    air = _load_clean_readings(spark, data_dir, AIR, "pm10", "pm2_5")
    return join_as_of(
        air,
        _load_clean_readings(spark, data_dir, WEATHER, *WEATHER.measures),
        max_age_hours,
        "weather_time",
    )


def ozone_8h_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily maximum eight-hour rolling mean of ozone, the standard exposure metric.

    A window needs at least six hours with a value and is assigned to the date of its last hour.
    """
    window = "OVER (PARTITION BY station_id ORDER BY hour RANGE 7 PRECEDING)"
    last_hour_start = hour_start("hour")
    return (
        _load_valid_values(spark, data_dir, AIR, "ozone")
        .groupBy("station_id", *to_columns(f"{time_bucket()} AS hour"))
        .agg(*to_columns("avg(ozone) AS ozone"))
        .selectExpr(
            "*", f"avg(ozone) {window} AS running", f"count(ozone) {window} AS hours"
        )
        .filter("hours >= 6")
        .groupBy(
            "station_id", *to_columns(f"{local_date(last_hour_start)} AS obs_date")
        )
        .agg(
            *to_columns(
                "int(count(*)) AS window_count",
                "max(running) AS ozone_8h_max",
                f"max_by({local_hour(last_hour_start)}, struct({round_stable('running')}, -hour)) AS peak_hour",
            )
        )
    )


def yearly_pm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentiles of valid PM2.5 per station and local year."""
    readings = _load_valid_values(spark, data_dir, AIR, "pm2_5").selectExpr(
        "*", f"year({local_date()}) AS obs_year"
    )
    quantiles = {"pm2_5_p50": 0.5, "pm2_5_p95": 0.95, "pm2_5_p99": 0.99}
    yearly = compute_exact_quantiles(
        readings, ["station_id", "obs_year"], "pm2_5", quantiles
    )
    return yearly.withColumnRenamed("value_count", "readings")


def rain_washout(
    spark: SparkSession, data_dir: str, margin_hours: int = 3
) -> DataFrame:
    """Measure rain washout by computing mean PM2.5 in the `margin_hours` before and after each rain event.

    The range join is bucketed by time, so each event only matches air readings in the buckets around its start and end.
    """
    lower_bound = add_hours("start_time", -margin_hours)
    upper_bound = add_hours("end_time", margin_hours)
    boundary_buckets = ", ".join(
        time_bucket(ts, margin_hours)
        for ts in (lower_bound, "start_time", "end_time", upper_bound)
    )
    events = merge_rain_events(
        extract_rain_spans(_load_valid_values(spark, data_dir, WEATHER, "prcp"))
    )
    air = _load_valid_values(spark, data_dir, AIR, "pm2_5").selectExpr(
        "*", f"{time_bucket(hours=margin_hours)} AS block"
    )
    return (
        events.selectExpr(
            "*", f"explode(array_distinct(array({boundary_buckets}))) AS block"
        )
        .join(air, ["station_id", "block"], "left")
        .groupBy("station_id", "start_time", "end_time")
        .agg(
            *to_columns(
                "max(rain_total) AS rain_total",
                f"avg(pm2_5) FILTER (WHERE obs_time >= {lower_bound} AND obs_time < start_time) AS pm_before",
                f"avg(pm2_5) FILTER (WHERE obs_time > end_time AND obs_time <= {upper_bound}) AS pm_after",
            )
        )
    )
