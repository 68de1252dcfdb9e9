"""Pollution analyses based on the archived daily files."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.health import health_category, health_index
from hazeline.functions.localtime import month_start
from hazeline.functions.measures import is_polluted, percentage
from hazeline.functions.sql import to_columns, inline_rows
from hazeline.operators.gaps import densify
from hazeline.operators.holidays import FEATURES
from hazeline.schema import DAY_KEY, POLLUTED_PM2_5
from hazeline.sources.tables import read_archive

POLLUTANTS = ("pm2_5_mean", "pm10_mean", "ozone_mean", "carbon_monoxide_mean")

_STATION_DATE_WINDOW = "OVER (PARTITION BY station_id ORDER BY obs_date)"


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive polluted days, with their peak and the following day's rainfall."""
    next_day_rain = f"if(lead(obs_date) {_STATION_DATE_WINDOW} = date_add(obs_date, 1), lead(precipitation_sum) {_STATION_DATE_WINDOW}, NULL)"
    return (
        read_archive(spark, data_dir)
        .selectExpr(*DAY_KEY, "pm2_5_mean", f"{next_day_rain} AS next_rain")
        .filter(f"pm2_5_mean > {POLLUTED_PM2_5}")
        .selectExpr(
            "*",
            f"unix_date(obs_date) - row_number() {_STATION_DATE_WINDOW} AS spell_no",
        )
        .groupBy("station_id", "spell_no")
        .agg(
            *to_columns(
                "min(obs_date) AS start_date",
                "max(obs_date) AS end_date",
                "int(count(*)) AS day_count",
                "avg(pm2_5_mean) AS pm2_5_mean",
                "max(pm2_5_mean) AS peak",
                "min_by(obs_date, struct(-pm2_5_mean, obs_date)) AS peak_date",
                "max_by(next_rain, obs_date) AS rain_after",
            )
        )
        .drop("spell_no")
    )


def health_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per station and month in each US Air Quality Index health category for particulate matter.

    Unlike `aqi_index_100`, which is relative to a station's own baseline, this is comparable across stations. Each
    day's category is the worse of its PM2.5 and PM10 categories.
    """
    days = (
        read_archive(spark, data_dir)
        .selectExpr("*", f"{health_index()} AS aqi")
        .filter("aqi IS NOT NULL")
    )
    percentage_expr = percentage(
        "day_count", "sum(day_count) OVER (PARTITION BY station_id, month_start)"
    )
    return (
        days.groupBy(
            "station_id",
            *to_columns(
                f"{month_start()} AS month_start",
                f"{health_category('aqi')} AS category",
            ),
        )
        .agg(*to_columns("count(*) AS day_count", "max(aqi) AS aqi_max"))
        .selectExpr("*", f"{percentage_expr} AS percentage")
    )


def weather_air_correlations(
    spark: SparkSession, data_dir: str, max_lag_days: int = 3
) -> DataFrame:
    """Correlate each weather feature with each pollutant per station, at lags from 0 to `max_lag_days`.

    The Pearson correlation is null if there are fewer than three pairs or either variable is constant.
    """
    lags = range(max_lag_days + 1)
    lead_exprs = (
        f"lead({name}, {lag}) {_STATION_DATE_WINDOW} AS {name}_{lag}"
        for name, lag in product(POLLUTANTS, lags)
    )
    feature_lag_rows = inline_rows(
        f"'{feature}' AS feature, {lag} AS lag_days, {feature} AS value, "
        + ", ".join(f"{name}_{lag} AS {name}" for name in POLLUTANTS)
        for feature, lag in product(FEATURES, lags)
    )

    def build_correlation_expr(name: str) -> str:
        pair_filter = f"FILTER (WHERE value IS NOT NULL AND {name} IS NOT NULL)"
        has_variance = " AND ".join(
            f"min({column}) {pair_filter} < max({column}) {pair_filter}"
            for column in ("value", name)
        )
        pearson = f"try_divide(regr_sxy({name}, value), sqrt(regr_sxx({name}, value) * regr_syy({name}, value)))"
        return f"if(regr_count({name}, value) >= 3 AND {has_variance}, {pearson}, NULL)"

    pollutant_rows = inline_rows(
        f"'{name}' AS pollutant, lag_days, {name}_pairs AS pairs, {name} AS correlation"
        for name in POLLUTANTS
    )
    return (
        densify(read_archive(spark, data_dir).select(*DAY_KEY, *FEATURES, *POLLUTANTS))
        .selectExpr("station_id", *FEATURES, *lead_exprs)
        .selectExpr("station_id", feature_lag_rows)
        .groupBy("station_id", "feature", "lag_days")
        .agg(
            *to_columns(
                *(f"regr_count({name}, value) AS {name}_pairs" for name in POLLUTANTS),
                *(f"{build_correlation_expr(name)} AS {name}" for name in POLLUTANTS),
            )
        )
        .selectExpr("station_id", "feature", pollutant_rows)
    )


def rainy_season_pm(
    spark: SparkSession, data_dir: str, min_days: int = 300
) -> DataFrame:
    """Detect each station's rainy season from its rainfall, and compare PM2.5 in and out of season.

    The season is the date range within a calendar year with the largest cumulative rainfall anomaly relative to that
    year's daily mean (Liebmann and Marengo, 2001). Ties are broken by earliest end date, then shortest duration. A year
    needs at least `min_days` non-null daily totals. Anomalies are scaled to integers (hundredths of a millimetre times
    the number of days) so that comparisons are exact.
    """
    year_partition = "PARTITION BY station_id, obs_year"
    running_window = (
        f"OVER ({year_partition} ORDER BY obs_date ROWS UNBOUNDED PRECEDING)"
    )
    period_filters = {
        "season": "obs_date BETWEEN start_date AND end_date",
        "other": "obs_date NOT BETWEEN start_date AND end_date",
    }
    metrics = {
        "days": "count(*)",
        "pm2_5": "avg(pm2_5_mean)",
        "polluted_days": f"count_if({is_polluted()})",
    }
    return (
        read_archive(spark, data_dir)
        .filter("precipitation_sum IS NOT NULL")
        .selectExpr(
            *DAY_KEY,
            "year(obs_date) AS obs_year",
            "pm2_5_mean",
            "CAST(precipitation_sum * 100 AS DECIMAL(28)) AS rain",
        )
        .selectExpr(
            "*",
            f"rain * count(*) OVER ({year_partition}) - sum(rain) OVER ({year_partition}) AS excess",
        )
        .selectExpr("*", f"sum(excess) {running_window} AS surplus")
        .selectExpr(
            "*",
            f"max(struct(excess - surplus AS deficit, obs_date)) {running_window} AS driest",
        )
        .selectExpr(
            "*",
            f"min(struct(-surplus - driest.deficit AS loss, obs_date, driest)) OVER ({year_partition}) AS best",
        )
        .filter("best.loss < 0")
        .selectExpr(
            "*", "best.driest.obs_date AS start_date", "best.obs_date AS end_date"
        )
        .groupBy("station_id", "obs_year", "start_date", "end_date")
        .agg(
            *to_columns(
                *(
                    f"{aggregate} FILTER (WHERE {condition}) AS {period}_{metric}"
                    for metric, aggregate in metrics.items()
                    for period, condition in period_filters.items()
                )
            )
        )
        .filter(f"season_days + other_days >= {min_days}")
    )
