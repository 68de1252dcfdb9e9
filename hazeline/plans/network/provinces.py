"""PM2.5 aggregates by city, province and network. Stations missing from `stations` are grouped under `unknown`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed
from hazeline.functions.localtime import local_month, month_start
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import array_of, to_columns, inline_rows
from hazeline.operators.cleaning import select_valid_values
from hazeline.operators.levels import estimate_area_levels
from hazeline.operators.places import with_station_details
from hazeline.operators.quantiles import compute_exact_quantiles
from hazeline.rules import AIR
from hazeline.schema import DAY_KEY, POLLUTED_PM2_5
from hazeline.sources.tables import read_archive, read_readings, read_table

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def _load_daily_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    days = read_archive(spark, data_dir).selectExpr(
        *DAY_KEY, f"{month_start()} AS month_start", "pm2_5_mean"
    )
    return days.filter("pm2_5_mean IS NOT NULL")


def _aggregate_station_months(days: DataFrame) -> DataFrame:
    return days.groupBy("station_id", "month_start").agg(
        *to_columns(
            "count(*) AS day_count",
            f"count_if(pm2_5_mean > {POLLUTED_PM2_5}) AS polluted_days",
            "avg(pm2_5_mean) AS pm2_5_mean",
        )
    )


def province_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily PM2.5 by month at city, province and network level, with an exact 95th percentile."""
    stations = read_table(spark, data_dir, "stations")
    area_levels = {"city": "city", "province": "province", "network": "'all'"}
    group_keys = ["area_level", "area", "month_start"]

    def explode_area_levels(df: DataFrame) -> DataFrame:
        area_rows = inline_rows(
            f"'{level}' AS area_level, {area} AS area"
            for level, area in area_levels.items()
        )
        return with_station_details(df, stations).selectExpr("*", area_rows)

    days = _load_daily_pm2_5(spark, data_dir)
    totals = (
        explode_area_levels(_aggregate_station_months(days))
        .groupBy(*group_keys)
        .agg(
            *to_columns(
                "count(*) AS station_count",
                "sum(day_count) AS station_days",
                "sum(polluted_days) AS polluted_days",
                "sum(pm2_5_mean * day_count) / sum(day_count) AS pm2_5_mean",
            )
        )
    )
    quantiles = compute_exact_quantiles(
        explode_area_levels(days), group_keys, "pm2_5_mean", {"pm2_5_p95": 0.95}
    )
    return totals.join(quantiles.drop("value_count"), group_keys)


def most_polluted_stations(
    spark: SparkSession, data_dir: str, top: int = 10, min_days: int = 20
) -> DataFrame:
    """Return the top stations per province and month, ranked by polluted days and then by mean PM2.5.

    A station is ranked only if it has at least `min_days` non-null daily values in the month.
    """
    months = _aggregate_station_months(_load_daily_pm2_5(spark, data_dir)).filter(
        f"day_count >= {min_days}"
    )
    order_by = f"polluted_days DESC, {round_stable('pm2_5_mean')} DESC, station_id"
    output_columns = (
        "station_id",
        "station_name",
        "day_count",
        "polluted_days",
        "pm2_5_mean",
    )
    return (
        with_station_details(months, read_table(spark, data_dir, "stations"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY province, month_start ORDER BY {order_by}) AS place",
        )
        .filter(f"place <= {top}")
        .select("province", "month_start", "place", *output_columns)
    )


def approx_pm_quantiles(
    spark: SparkSession, data_dir: str, percent_points: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Approximate percentiles of valid hourly PM2.5 per province and month using mergeable quantile sketches."""
    readings = select_valid_values(read_readings(spark, data_dir, AIR), AIR, "pm2_5")
    probabilities = array_of(f"{percentile}D / 100" for percentile in percent_points)
    percentile_rows = inline_rows(
        f"{percentile} AS percent_point, readings, estimates[{index}] AS estimate"
        for index, percentile in enumerate(percent_points)
    )
    return (
        with_station_details(readings, read_table(spark, data_dir, "stations"))
        .groupBy("province", *to_columns(f"{local_month()} AS month_start"))
        .agg(
            *to_columns(
                "count(*) AS readings",
                f"percentile_approx(pm2_5, {probabilities}, {_SKETCH_ACCURACY}) AS estimates",
            )
        )
        .selectExpr("province", "month_start", percentile_rows)
    )


def adjusted_province_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily PM2.5 per province, adjusted so that changes in the set of reporting stations don't shift it."""
    enriched = with_station_details(
        _load_daily_pm2_5(spark, data_dir), read_table(spark, data_dir, "stations")
    )
    days = checkpointed(enriched.select("province", *DAY_KEY, "pm2_5_mean"))
    group_keys = ["province", "obs_date"]
    unadjusted = days.groupBy(*group_keys).agg(
        *to_columns("count(*) AS station_count", "avg(pm2_5_mean) AS plain_mean")
    )
    return unadjusted.join(
        estimate_area_levels(days, "province", "pm2_5_mean"), group_keys
    ).withColumnRenamed("level", "adjusted_level")
