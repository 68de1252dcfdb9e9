"""Jobs that fill gaps in the archived daily files and backtest the accuracy of gap filling."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir
from hazeline.functions.sql import to_columns, inline_rows
from hazeline.operators.gaps import densify, fill_gaps_with_audit
from hazeline.schema import DAILY_MEASURES, DAY_KEY
from hazeline.sources.exports import write_table
from hazeline.sources.tables import read_archive

BACKTEST_MEASURES = (
    "temperature_mean",
    "wind_speed_mean",
    "air_pressure",
    "pm2_5_mean",
)


def fill_archive_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill the archive's missing days and values, and list every filled cell with its imputation method.

    Rain is filled with 0, all other measures by linear interpolation or from the nearest day. Writes the complete
    table to `daily`.
    """
    densified = densify(read_archive(spark, data_dir), defaults={"qa_flags": "''"})
    filled = fill_gaps_with_audit(
        densified, DAILY_MEASURES, zero_filled=["precipitation_sum"]
    )
    stored = write_table(
        filled, f"{resolve_job_dir(spark, output_dir, 'fill_archive_gaps')}/daily"
    )
    return stored.selectExpr(*DAY_KEY, "inline(fills)")


def gap_fill_backtest(
    spark: SparkSession, data_dir: str, gap_lengths: Sequence[int] = (1, 3, 7, 15)
) -> DataFrame:
    """Estimate the gap-filling error by treating each observed day as the midpoint of an odd-length gap.

    Compares the mean absolute error of linear interpolation with that of forward fill.
    """
    if any(length < 1 or length % 2 == 0 for length in gap_lengths):
        raise ValueError(
            f"Only a gap of an odd length has a middle day: {list(gap_lengths)}"
        )
    scenarios = {
        f"{name}_{length}": (name, length)
        for name, length in product(BACKTEST_MEASURES, gap_lengths)
    }
    date_window = "OVER (PARTITION BY station_id ORDER BY obs_date)"
    error_exprs, metric_exprs = [], []
    for scenario, (name, length) in scenarios.items():
        lag_expr, lead_expr = (
            f"{window_fn}({name}, {(length + 1) // 2}) {date_window}"
            for window_fn in ("lag", "lead")
        )
        error_exprs += [
            f"abs({name} - ({lag_expr} + {lead_expr}) / 2) AS {scenario}_linear",
            f"if({lead_expr} IS NULL, NULL, abs({name} - {lag_expr})) AS {scenario}_carry",
        ]
        metric_exprs += [
            f"count({scenario}_linear) AS {scenario}_cases",
            f"avg({scenario}_linear) AS {scenario}_linear",
            f"avg({scenario}_carry) AS {scenario}_carry",
        ]
    unpivot_expr = inline_rows(
        f"""'{name}' AS measure_name, {length} AS gap_days, {scenario}_cases AS cases,
        {scenario}_linear AS linear_mae, {scenario}_carry AS carry_mae"""
        for scenario, (name, length) in scenarios.items()
    )
    return (
        densify(read_archive(spark, data_dir).select(*DAY_KEY, *BACKTEST_MEASURES))
        .selectExpr("station_id", *error_exprs)
        .groupBy("station_id")
        .agg(*to_columns(*metric_exprs))
        .selectExpr("station_id", unpivot_expr)
        .filter("cases > 0")
    )
