"""Spatial jobs that use the stations near a station or map point. Distances are great-circle kilometres."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.localtime import local_date
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import to_columns, literal
from hazeline.operators.cleaning import select_valid_values
from hazeline.operators.gaps import densify
from hazeline.operators.neighbours import (
    estimate_at_points,
    fill_from_neighbours,
    label_regional_events,
    with_neighbour_medians,
)
from hazeline.rules import WEATHER
from hazeline.schema import DAY_KEY, POLLUTED_PM2_5
from hazeline.sources.tables import read_archive, read_readings, read_table


def _load_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = select_valid_values(
        read_readings(spark, data_dir, WEATHER), WEATHER, "temp"
    )
    grouped = readings.groupBy("station_id", *to_columns(f"{local_date()} AS obs_date"))
    return grouped.agg(*to_columns("avg(temp) AS temperature_mean"))


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, radius_km: float = 10, tolerance: float = 3
) -> DataFrame:
    """Flag biased thermometers by comparing each station's daily mean with the median of at least two neighbours."""
    days = _load_daily_temperatures(spark, data_dir)
    stations = read_table(spark, data_dir, "stations")
    return (
        with_neighbour_medians(days, stations, "temperature_mean", radius_km)
        .filter("neighbours >= 2")
        .selectExpr(
            "*",
            f"{round_stable('abs(temperature_mean - neighbour_median)')} > {literal(tolerance)} AS suspect",
        )
    )


def thermometer_shifts(
    spark: SparkSession, data_dir: str, radius_km: float = 10, min_days: int = 3
) -> DataFrame:
    """Detect the most likely change point in each thermometer's bias against its neighbours, e.g. a move or repair.

    Evaluates every split with at least `min_days` on each side, as in the standard normal homogeneity test
    (Alexandersson, 1986). `explained_share` is the fraction of bias variance explained by the best split, and is close
    to 1 for a clear step change.
    """
    running_window = "OVER (PARTITION BY station_id ORDER BY obs_date)"
    station_window = "OVER (PARTITION BY station_id)"
    between_variance = "days_before * days_after * pow((bias_after - bias_before) / (days_before + days_after), 2)"
    rank_spec = f"PARTITION BY station_id ORDER BY {round_stable('explained_share')} DESC, shift_date"
    return (
        neighbour_temperature_check(spark, data_dir, radius_km)
        .selectExpr(
            *DAY_KEY, f"{round_stable('temperature_mean - neighbour_median')} AS bias"
        )
        .selectExpr(
            "station_id",
            "obs_date AS shift_date",
            f"count(*) {running_window} - 1 AS days_before",
            f"count(*) {station_window} - count(*) {running_window} + 1 AS days_after",
            f"sum(bias) {running_window} - bias AS sum_before",
            f"sum(bias) {station_window} - sum(bias) {running_window} + bias AS sum_after",
            f"var_pop(bias) {station_window} AS variance",
        )
        .filter(
            f"least(days_before, days_after) >= {max(min_days, 1)} AND variance > 0"
        )
        .selectExpr(
            "*",
            "sum_before / days_before AS bias_before",
            "sum_after / days_after AS bias_after",
        )
        .selectExpr("*", f"{between_variance} / variance AS explained_share")
        .selectExpr("*", f"row_number() OVER ({rank_spec}) AS place")
        .filter("place = 1")
        .drop("sum_before", "sum_after", "variance", "place")
    )


def point_daily_temperature(
    spark: SparkSession, data_dir: str, radius_km: float = 35, nearest: int = 4
) -> DataFrame:
    """Estimate the daily temperature at each requested map point from the nearest stations with data."""
    requests, stations = (
        read_table(spark, data_dir, name) for name in ("extract_requests", "stations")
    )
    days = _load_daily_temperatures(spark, data_dir)
    return estimate_at_points(
        requests, days, stations, "temperature_mean", radius_km, nearest
    )


def neighbour_gap_fill(
    spark: SparkSession, data_dir: str, radius_km: float = 5
) -> DataFrame:
    """Impute missing daily PM2.5 from nearby stations, iterating until no more gaps can be filled."""
    dense_days = densify(read_archive(spark, data_dir).select(*DAY_KEY, "pm2_5_mean"))
    return fill_from_neighbours(
        dense_days, read_table(spark, data_dir, "stations"), "pm2_5_mean", radius_km
    )


def regional_pollution_events(
    spark: SparkSession, data_dir: str, radius_km: float = 10
) -> DataFrame:
    """Group polluted days across neighbouring stations and consecutive dates into regional events."""
    polluted_days = (
        read_archive(spark, data_dir)
        .select(*DAY_KEY, "pm2_5_mean")
        .filter(f"pm2_5_mean > {POLLUTED_PM2_5}")
    )
    return (
        label_regional_events(
            polluted_days, read_table(spark, data_dir, "stations"), radius_km
        )
        .groupBy("event", "station_id")
        .agg(
            *to_columns(
                "min(obs_date) AS start_date",
                "max(obs_date) AS end_date",
                "count(*) AS station_days",
                "max(pm2_5_mean) AS peak",
            )
        )
        .groupBy("event")
        .agg(
            *to_columns(
                "min(start_date) AS start_date",
                "min_by(station_id, struct(start_date, station_id)) AS first_station",
                "max(end_date) AS end_date",
                "count(*) AS station_count",
                "sum(station_days) AS station_days",
                "max(peak) AS peak",
            )
        )
        .drop("event")
    )
