"""Build chart datasets from tables with one row per station and day, or per station and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.frames import union_all
from hazeline.functions.localtime import WEEKDAYS, month_label
from hazeline.functions.measures import (
    WIND_SECTORS,
    percentage,
    round_stable,
    wind_sector,
)
from hazeline.functions.sql import to_columns, inline_rows
from hazeline.operators.regression import linear_fit_aggregates

SPEED_CLASSES = 6
CHARTED_MEASURES = (
    "precipitation_sum",
    "wind_speed_mean",
    "wind_direction_mean",
    "pm2_5_mean",
)

_PM_SERIES = ("pm2_5_mean", "aqi_index_100")
_DAY_COUNT_SERIES = ("rainy_days_count", "polluted_days_count")


def _select_monthly_series(monthly: DataFrame, series: Sequence[str]) -> DataFrame:
    return monthly.selectExpr(
        "station_id",
        "month_start",
        f"{month_label('month_start')} AS month_label",
        *series,
    )


def pm_trend(monthly: DataFrame) -> DataFrame:
    """Return monthly PM2.5 and its air quality index, with month labels."""
    return _select_monthly_series(monthly, _PM_SERIES)


def day_counts(monthly: DataFrame) -> DataFrame:
    """Return monthly counts of rainy and polluted days, with month labels."""
    return _select_monthly_series(monthly, _DAY_COUNT_SERIES)


def heatmap(daily: DataFrame, weekday_labels: Sequence[str] = WEEKDAYS) -> DataFrame:
    """Return mean PM2.5 per station and month number, pivoted to one column per weekday starting with Monday."""
    weekday_aggs = (
        f"avg(pm2_5_mean) FILTER (WHERE weekday(obs_date) = {weekday}) AS `{label}`"
        for weekday, label in enumerate(weekday_labels)
    )
    non_null_df = daily.filter("pm2_5_mean IS NOT NULL")
    return non_null_df.groupBy(
        "station_id", *to_columns("month(obs_date) AS month_no")
    ).agg(*to_columns(*weekday_aggs))


def wind_frequencies(
    daily: DataFrame, num_sectors: int = WIND_SECTORS, num_classes: int = SPEED_CLASSES
) -> DataFrame:
    """Count days per station, direction sector and speed class, including zero counts.

    Speed classes are equal-width bins starting at the station's minimum speed. The last one starts at its maximum.
    """
    wind_df = daily.filter(
        "wind_direction_mean IS NOT NULL AND wind_speed_mean IS NOT NULL"
    ).selectExpr(
        "station_id",
        "wind_speed_mean AS speed",
        f"{wind_sector('wind_direction_mean', num_sectors)} AS sector",
        "min(wind_speed_mean) OVER (PARTITION BY station_id) AS low",
        "max(wind_speed_mean) OVER (PARTITION BY station_id) AS high",
    )
    max_class = num_classes - 1
    speed_class_expr = f"if(low < high, int(floor({round_stable(f'{max_class} * (speed - low) / (high - low)')})), {max_class})"
    histograms_df = (
        wind_df.groupBy(
            "station_id",
            *to_columns(f"sector * {num_classes} + {speed_class_expr} AS cell"),
        )
        .agg(*to_columns("count(*) AS days"))
        .groupBy("station_id")
        .agg(
            *to_columns(
                "map_from_entries(collect_list(struct(cell, days))) AS rose",
                "sum(days) AS all_days",
            )
        )
    )
    day_count_expr = "coalesce(try_element_at(rose, cell), 0L)"
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {num_sectors * num_classes - 1})) AS cell"
    ).selectExpr(
        "station_id",
        f"int(cell DIV {num_classes}) AS sector",
        f"cell % {num_classes} + 1 AS speed_class",
        f"{day_count_expr} AS day_count",
        f"{percentage(day_count_expr, 'all_days')} AS percentage",
    )


def rain_points(daily: DataFrame) -> DataFrame:
    """Return the scatter plot points: all days with non-null precipitation and PM2.5, including dry days."""
    return daily.select(
        "station_id", "obs_date", "precipitation_sum", "pm2_5_mean"
    ).dropna()


def wet_days(daily: DataFrame) -> DataFrame:
    """Return the scatter points with positive precipitation, to which the trend line is fitted."""
    return rain_points(daily).filter("precipitation_sum > 0")


def rain_trend(daily: DataFrame) -> DataFrame:
    """Fit a least-squares regression of PM2.5 on precipitation over each station's wet days."""
    summary_aggs = (
        "count(*) AS wet_days",
        "min(precipitation_sum) AS rain_min",
        "max(precipitation_sum) AS rain_max",
    )
    return (
        wet_days(daily)
        .groupBy("station_id")
        .agg(
            *to_columns(
                *summary_aggs, *linear_fit_aggregates("pm2_5_mean", "precipitation_sum")
            )
        )
    )


def build_chart_tables(daily: DataFrame, monthly: DataFrame) -> dict[str, DataFrame]:
    """Return the five chart tables and the scatter points, keyed by name."""
    return {
        "pm_trend": pm_trend(monthly),
        "day_counts": day_counts(monthly),
        "heatmap": heatmap(daily),
        "wind_rose": wind_frequencies(daily),
        "rain_trend": rain_trend(daily),
        "rain_points": rain_points(daily),
    }


def unpivot_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the five charts from `build_chart_tables` into one long table of `chart`, `x_label`, `series` and `plotted`."""

    def build_unpivot_exprs(columns: Sequence[str]) -> list[str]:
        return [
            inline_rows(
                f"'{name}' AS series, double({name}) AS plotted" for name in columns
            )
        ]

    chart_specs = {
        "pm_trend": ("month_label", build_unpivot_exprs(_PM_SERIES)),
        "day_counts": ("month_label", build_unpivot_exprs(_DAY_COUNT_SERIES)),
        "heatmap": ("string(month_no)", build_unpivot_exprs(WEEKDAYS)),
        "wind_rose": (
            "string(sector)",
            ["string(speed_class) AS series", "percentage AS plotted"],
        ),
        "rain_trend": ("'line'", build_unpivot_exprs(["slope", "intercept"])),
    }
    return union_all(
        charts[chart].selectExpr(
            "station_id",
            f"'{chart}' AS chart",
            f"{label_expr} AS x_label",
            *series_exprs,
        )
        for chart, (label_expr, series_exprs) in chart_specs.items()
    )
