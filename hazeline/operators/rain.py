"""Sessionisation of readings with precipitation into rain events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.operators.sequences import merge_spans
from hazeline.schema import STATION_KEY

EVENT_GAP_HOURS = 3


def extract_rain_spans(clean_df: DataFrame) -> DataFrame:
    """Convert each clean reading with positive precipitation into a single-reading span."""
    return clean_df.filter("prcp > 0").selectExpr(
        "station_id",
        "obs_time AS start_time",
        "obs_time AS end_time",
        "1L AS wet_readings",
        "prcp AS rain_total",
        "prcp AS rain_peak",
    )


def merge_rain_events(
    spans_df: DataFrame,
    gap_hours: int = EVENT_GAP_HOURS,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Merge spans from `extract_rain_spans` or existing events at most `gap_hours` apart, ignoring dry readings."""
    return merge_spans(
        spans_df,
        gap_hours,
        {"wet_readings": "sum", "rain_total": "sum", "rain_peak": "max"},
        keys,
    )
