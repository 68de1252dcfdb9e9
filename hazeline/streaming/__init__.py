"""Structured Streaming jobs.

Each job processes its input files in arrival order, writes its tables and checkpoint to `<output_dir>/<job name>`,
and returns the result table. Rerunning a job with the same directory resumes from the checkpoint.
"""

from hazeline.streaming.feeds import (
    stream_clean_weather,
    stream_raw_files,
    stream_weather_air_pairs,
)
from hazeline.streaming.monitoring import (
    stream_latest_conditions,
    stream_outages,
    stream_rule_counts,
)
from hazeline.streaming.summaries import (
    stream_daily_air,
    stream_pm_alerts,
    stream_rain_events,
)

__all__ = [
    "stream_clean_weather",
    "stream_daily_air",
    "stream_latest_conditions",
    "stream_outages",
    "stream_pm_alerts",
    "stream_rain_events",
    "stream_raw_files",
    "stream_rule_counts",
    "stream_weather_air_pairs",
]
