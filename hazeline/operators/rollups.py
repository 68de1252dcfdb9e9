"""Daily, weekly and monthly rollups of clean readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.frames import get_shuffle_partitions, union_all
from hazeline.functions.flags import combine_flags, format_flags, union_flags
from hazeline.functions.localtime import local_date, month_start, week_end
from hazeline.functions.measures import (
    is_polluted,
    is_rainy,
    count_null_cells,
    percentage,
    quantile,
)
from hazeline.functions.sql import to_columns
from hazeline.operators.cleaning import rule_ids, get_applicable_rules
from hazeline.operators.gaps import densify, interpolate
from hazeline.rules import AIR, WEATHER, Feed
from hazeline.schema import DAILY_MEASURES, DAY_KEY

DAILY_COLUMNS = (*DAY_KEY, *DAILY_MEASURES, "qa_flags")

# Default values for periods with no readings. All other columns stay null.
_EMPTY_PERIOD_DEFAULTS = {
    "readings": "0L",
    "precipitation_sum": "0D",
    "precipitation_total": "0D",
    "rainy_days_count": "0L",
    "polluted_days_count": "0L",
    "qa_flags": "''",
}

# Each entry is (monthly column, daily source column, aggregate expression).
_MONTHLY_AGGREGATES = (
    ("temperature_mean", "temperature_mean", "avg(temperature_mean)"),
    ("temperature_p50", "temperature_p50", quantile("temperature_p50", 0.5)),
    ("temperature_p95", "temperature_p95", quantile("temperature_p95", 0.95)),
    (
        "precipitation_total",
        "precipitation_sum",
        "coalesce(sum(precipitation_sum), 0D)",
    ),
    ("rainy_days_count", "precipitation_sum", f"count_if({is_rainy()})"),
    ("wind_speed_mean", "wind_speed_mean", "avg(wind_speed_mean)"),
    ("pm2_5_mean", "pm2_5_mean", "avg(pm2_5_mean)"),
    ("polluted_days_count", "pm2_5_mean", f"count_if({is_polluted()})"),
    ("qa_flags", "qa_flags", union_flags()),
)


def compute_daily_statistics(
    clean_df: DataFrame, feed: Feed, extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean readings by station and local day into the feed's statistics, QA flags and any `extra_aggs`.

    After deduplication, a station reporting every second has at most 86,400 rows per day, so partitioning by station
    and day limits skew. Exact quantiles need every value, so raw rows are shuffled: partial aggregates would only be
    larger. Readings that have `local_day` from the cleaning step are already partitioned by it.
    """
    if "local_day" in clean_df.columns:
        dated_df = clean_df.withColumnRenamed("local_day", "obs_date")
    else:
        dated_df = clean_df.selectExpr(
            "*", f"{local_date(zone=feed.zone)} AS obs_date"
        ).repartition(*DAY_KEY)
    flags_sql = format_flags(
        "bit_or(flag_bits)", rule_ids(get_applicable_rules(clean_df, feed)), sort=True
    )
    agg_exprs = (f"{aggregate} AS {name}" for name, aggregate in feed.daily.items())
    grouped = dated_df.groupBy(*DAY_KEY)
    return grouped.agg(
        *to_columns(
            "count(*) AS readings", *agg_exprs, f"{flags_sql} AS qa_flags", *extra_aggs
        )
    )


def densify_days(daily_stats_df: DataFrame) -> DataFrame:
    """Add a row for each missing day in a station's date range, with zero precipitation and no QA flags."""
    return densify(daily_stats_df, defaults=_EMPTY_PERIOD_DEFAULTS)


def merge_days(weather_daily_df: DataFrame, air_daily_df: DataFrame) -> DataFrame:
    """Merge weather and air statistics into the daily table, filling gaps within each feed's own date range.

    Returns `DAILY_COLUMNS` plus `weather_filled` and `air_filled`, which count the values filled that day and are null
    outside the feed's date range. Both inputs are shuffled once, by station, so weekly and monthly rollups of the
    result need no further shuffle.
    """
    measures_by_feed = {"weather": list(WEATHER.daily), "air": list(AIR.daily)}
    unioned_df = union_all(
        feed_df.selectExpr(
            *DAY_KEY, *measures_by_feed[feed_name], f"qa_flags AS {feed_name}_flags"
        )
        for feed_name, feed_df in zip(
            measures_by_feed, (weather_daily_df, air_daily_df)
        )
    )
    grouped = unioned_df.repartition(
        get_shuffle_partitions(unioned_df), "station_id"
    ).groupBy(*DAY_KEY)
    merged_df = grouped.agg(
        *to_columns(
            *(f"max({name}) AS {name}" for name in unioned_df.columns[len(DAY_KEY) :])
        )
    )
    coverage_exprs, fill_count_exprs = [], []
    for feed_name, measures in measures_by_feed.items():
        date_window_sql = f"(if({feed_name}_flags IS NULL, NULL, obs_date)) OVER (PARTITION BY station_id)"
        coverage_exprs += [
            f"obs_date >= min{date_window_sql} AND obs_date <= max{date_window_sql} AS in_{feed_name}",
            f"{count_null_cells(measures)} AS {feed_name}_gaps",
        ]
        fill_count_exprs.append(
            f"if(in_{feed_name}, {feed_name}_gaps - {count_null_cells(measures)}, NULL) AS {feed_name}_filled"
        )
    dense_df = (
        densify(merged_df)
        .fillna({"precipitation_sum": 0})
        .selectExpr("*", *coverage_exprs)
    )
    return interpolate(
        dense_df.filter("in_weather OR in_air"), DAILY_MEASURES
    ).selectExpr(
        *DAY_KEY,
        *(
            f"if(in_{feed_name}, {name}, NULL) AS {name}"
            for feed_name, measures in measures_by_feed.items()
            for name in measures
        ),
        f"{combine_flags('weather_flags', 'air_flags')} AS qa_flags",
        *fill_count_exprs,
    )


def weekly_table(daily: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of pressure per station and Monday-to-Sunday week, keyed by its Sunday."""
    dated_df = daily.selectExpr("*", f"{week_end()} AS week_end").repartition(
        "station_id"
    )
    weekly_df = dated_df.groupBy("station_id", "week_end").agg(
        *to_columns(
            "avg(air_pressure) AS pressure_mean",
            "if(min(air_pressure) < max(air_pressure), stddev_samp(air_pressure), 0D) AS pressure_std",
            f"{union_flags()} AS qa_flags",
        )
    )
    return densify(
        weekly_df, "week_end", "week", _EMPTY_PERIOD_DEFAULTS | {"pressure_std": "0D"}
    )


def monthly_table(daily: DataFrame) -> DataFrame:
    """Aggregate temperature, rain, wind and PM2.5 by station and calendar month, using the available daily columns.

    `aqi_index_100` is a month's PM2.5 as a percentage of the unweighted mean of the station's monthly values. It is not
    a health index.
    """
    available_cols = daily.columns
    agg_exprs = (
        f"{aggregate} AS {name}"
        for name, source_col, aggregate in _MONTHLY_AGGREGATES
        if source_col in available_cols
    )
    dated_df = daily.selectExpr("*", f"{month_start()} AS month_start").repartition(
        "station_id"
    )
    monthly_df = dated_df.groupBy("station_id", "month_start").agg(
        *to_columns(*agg_exprs)
    )
    aqi_index_sql = percentage(
        "pm2_5_mean", "avg(pm2_5_mean) OVER (PARTITION BY station_id)"
    )
    return densify(
        monthly_df, "month_start", "month", _EMPTY_PERIOD_DEFAULTS
    ).selectExpr("*", f"{aqi_index_sql} AS aqi_index_100")
