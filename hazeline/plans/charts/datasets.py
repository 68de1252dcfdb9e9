"""Build chart datasets for every station in the daily archive. This module does not render charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.localtime import WEEKDAYS
from hazeline.functions.measures import percentage
from hazeline.functions.sql import to_columns
from hazeline.operators import charts
from hazeline.operators.bootstrap import trend_band
from hazeline.operators.places import with_station_details
from hazeline.operators.rollups import monthly_table
from hazeline.schema import DAY_KEY
from hazeline.session import map_concurrently
from hazeline.sources.exports import write_table
from hazeline.sources.tables import read_archive, read_table


def write_charts(
    daily: DataFrame, monthly: DataFrame, job_dir: str
) -> dict[str, DataFrame]:
    """Write each chart table and the scatter points to separate subdirectories, and return the written tables."""
    tables = charts.build_chart_tables(daily, monthly)
    written_tables = map_concurrently(
        daily.sparkSession,
        lambda name: write_table(tables[name], f"{job_dir}/{name}"),
        tables,
    )
    return dict(zip(tables, written_tables))


def chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all five chart datasets for every station, and return them as a single long-format table.

    Writes `pm_trend`, `day_counts`, `heatmap`, `wind_rose`, `rain_trend` and the scatter plot's `rain_points`.
    """
    daily = checkpointed(
        read_archive(spark, data_dir).select(*DAY_KEY, *charts.CHARTED_MEASURES)
    )
    job_dir = resolve_job_dir(spark, output_dir, "chart_datasets")
    return charts.unpivot_charts(write_charts(daily, monthly_table(daily), job_dir))


def monthly_pm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly PM2.5 and its index relative to the station's mean (mean = 100)."""
    return charts.pm_trend(monthly_table(read_archive(spark, data_dir)))


def rainy_vs_polluted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rainy days and polluted days per station and month."""
    return charts.day_counts(monthly_table(read_archive(spark, data_dir)))


def month_weekday_heatmap(
    spark: SparkSession, data_dir: str, weekday_labels: Sequence[str] = WEEKDAYS
) -> DataFrame:
    """Return each station's mean PM2.5 as a month-by-weekday matrix."""
    return charts.heatmap(read_archive(spark, data_dir), weekday_labels)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily wind frequencies across 16 direction sectors and six speed classes."""
    return charts.wind_frequencies(read_archive(spark, data_dir))


def rain_pm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's linear trend of PM2.5 against rainfall on wet days."""
    return charts.rain_trend(read_archive(spark, data_dir))


def rain_pm_trend_band(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence band at 100 points along each station's trend of PM2.5 against rainfall."""
    wet_days = charts.wet_days(read_archive(spark, data_dir))
    band = trend_band(
        wet_days, "precipitation_sum", "pm2_5_mean", resamples=resamples, seed=seed
    )
    return band.withColumnRenamed("position", "rain")


def rain_pm_density(
    spark: SparkSession, data_dir: str, cell_size: int = 5
) -> DataFrame:
    """Compute a 2D histogram of rainfall and PM2.5 per province, with each bin labelled by its upper edges."""
    points = charts.rain_points(read_archive(spark, data_dir))
    bin_edges = to_columns(
        f"ceil(precipitation_sum / {cell_size}) * {cell_size} AS rain_to",
        f"ceil(pm2_5_mean / {cell_size}) * {cell_size} AS pm_to",
    )
    return (
        with_station_details(points, read_table(spark, data_dir, "stations"))
        .groupBy("province", *bin_edges)
        .agg(*to_columns("count(*) AS day_count"))
        .selectExpr(
            "*",
            f"{percentage('day_count', 'sum(day_count) OVER (PARTITION BY province)')} AS percentage",
        )
    )
