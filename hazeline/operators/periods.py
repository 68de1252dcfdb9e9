"""Range joins between dated rows and the periods that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.frames import join_aggregate
from hazeline.functions.localtime import local_date
from hazeline.functions.sql import to_columns

_BLOCK_DAYS = 8


def _date_block_sql(date_expr: str) -> str:
    return f"int(floor(unix_date({date_expr}) / {_BLOCK_DAYS}))"


def join_periods(
    df: DataFrame, periods_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows to periods on `keys` where `obs_date` is between `start_date` and `end_date`, inclusive.

    The join key includes a multi-day block, which spreads hot keys across partitions and compares rows only with
    nearby periods. Periods are first clipped to their key's date range, so open-ended periods add no extra cost.
    """
    matched_df = df.join(periods_df.select(*keys).distinct(), list(keys), "left_semi")
    date_ranges_df = matched_df.groupBy(*keys).agg(
        *to_columns("min(obs_date) AS first_date", "max(obs_date) AS last_date")
    )
    first_block = _date_block_sql("greatest(start_date, first_date)")
    last_block = _date_block_sql("least(end_date, last_date)")
    period_blocks_df = (
        join_aggregate(periods_df, date_ranges_df, keys)
        .filter(
            "start_date <= end_date AND start_date <= last_date AND end_date >= first_date"
        )
        .selectExpr(
            *periods_df.columns,
            f"explode(sequence({first_block}, {last_block})) AS block",
        )
    )
    joined_df = df.selectExpr("*", f"{_date_block_sql('obs_date')} AS block").join(
        period_blocks_df, [*keys, "block"]
    )
    return joined_df.filter("obs_date >= start_date AND obs_date <= end_date").drop(
        "block"
    )


def with_day_type(readings_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add a `day_type` column that classifies each reading's local date as `holiday`, `weekend` or `workday`."""
    holiday_lookup_df = (
        holidays_df.select("obs_date")
        .distinct()
        .selectExpr("obs_date", "true AS is_holiday")
    )
    joined_df = readings_df.selectExpr("*", f"{local_date()} AS obs_date").join(
        holiday_lookup_df, "obs_date", "left"
    )
    day_type_sql = "CASE WHEN is_holiday THEN 'holiday' WHEN weekday(obs_date) >= 5 THEN 'weekend' ELSE 'workday' END"
    return joined_df.selectExpr(*readings_df.columns, f"{day_type_sql} AS day_type")
