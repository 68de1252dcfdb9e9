"""Validate and expand air-quality API responses, each holding a time axis and one array of values per measure."""

from pyspark.sql import DataFrame

from hazeline.functions.measures import nan_to_null
from hazeline.functions.sql import any_of
from hazeline.schema import AIR_MEASURES

# Sort columns for expanded readings: latest fetch first, with ties broken by the highest response ID.
NEWEST_FIRST = ("fetch_age", "response_age")

# Use decimal arithmetic because a corrupt axis can overflow a 64-bit subtraction.
_AXIS_POINT_COUNT_SQL = (
    "(CAST(end_s AS DECIMAL(20)) - start_s + interval_s - 1) DIV interval_s"
)
_AXIS_TOO_LONG_SQL = "CAST(end_s AS DECIMAL(20)) - start_s > interval_s * 2147483647L"

_INVALID_REASON_SQL = f"""CASE
    WHEN start_s IS NULL OR end_s IS NULL OR interval_s IS NULL THEN 'incomplete_axis'
    WHEN interval_s <= 0 THEN 'step_not_positive'
    WHEN end_s <= start_s THEN 'end_not_after_start'
    WHEN {any_of(f"{name} IS NULL" for name in AIR_MEASURES)} THEN 'missing_list'
    WHEN {_AXIS_TOO_LONG_SQL} THEN 'wrong_list_length'
    WHEN {any_of(f"size({name}) != {_AXIS_POINT_COUNT_SQL}" for name in AIR_MEASURES)} THEN 'wrong_list_length'
END"""


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return one row, with a `reason`, per response whose time axis is invalid or doesn't match its arrays."""
    validated_df = responses.selectExpr(
        "response_id", "station_id", "fetched_at", f"{_INVALID_REASON_SQL} AS reason"
    )
    return validated_df.filter("reason IS NOT NULL").distinct()


def expand_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one reading per time step, deduplicating cached copies by `response_id`."""
    valid_df = responses.filter(f"{_INVALID_REASON_SQL} IS NULL").dropDuplicates(
        ["response_id"]
    )
    exploded_df = valid_df.selectExpr(
        "*", f"posexplode(arrays_zip({', '.join(AIR_MEASURES)})) AS (step, point)"
    )
    return exploded_df.selectExpr(
        "response_id",
        "station_id",
        "fetched_at",
        "~unix_micros(fetched_at) AS fetch_age",
        "~response_id AS response_age",
        "timestamp_seconds(start_s + bigint(step) * interval_s) AS obs_time",
        *(f"{nan_to_null('point.' + name)} AS {name}" for name in AIR_MEASURES),
    )
