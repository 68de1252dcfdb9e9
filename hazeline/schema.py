"""Column names, thresholds and the declared schemas of the input tables."""

from collections.abc import Iterable

WEATHER_MEASURES = ("temp", "prcp", "wspd", "wdir", "pres")
AIR_MEASURES = ("pm10", "pm2_5", "uv_index", "ozone", "carbon_monoxide")
HOURLY_MEASURES = (*WEATHER_MEASURES, *AIR_MEASURES)
DATASET_MEASURES = {"weather": WEATHER_MEASURES, "air_quality": AIR_MEASURES}

DAILY_MEASURES = (
    "temperature_mean",
    "temperature_p50",
    "temperature_p95",
    "precipitation_sum",
    "wind_speed_mean",
    "wind_direction_mean",
    "air_pressure",
    "pm10_mean",
    "pm10_p95",
    "pm2_5_mean",
    "pm2_5_p95",
    "uv_index_max",
    "ozone_mean",
    "carbon_monoxide_mean",
)

STATION_KEY = ["station_id"]
READING_KEY = ["station_id", "obs_time"]
DAY_KEY = ["station_id", "obs_date"]
MONTH_KEY = ["station_id", "month_start"]

# Daily thresholds: rainy at or above RAINY_DAY_MM (mm), polluted above POLLUTED_PM2_5 (PM2.5 in µg/m³).
RAINY_DAY_MM = 1
POLLUTED_PM2_5 = 50


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares each column as DOUBLE."""
    return ", ".join(f"{name} DOUBLE" for name in names)


_READING_BASE_SCHEMA = (
    "seq BIGINT, station_id BIGINT, obs_time TIMESTAMP, received_at TIMESTAMP"
)

TABLE_SCHEMAS = {
    "weather_hourly": f"{_READING_BASE_SCHEMA}, {double_columns_ddl(WEATHER_MEASURES)}",
    "air_hourly": f"{_READING_BASE_SCHEMA}, {double_columns_ddl(AIR_MEASURES)}",
    "raw_files": "file_id BIGINT, station_id BIGINT, dataset STRING, file_name STRING, csv_text STRING",
    "air_responses": (
        "response_id BIGINT, station_id BIGINT, fetched_at TIMESTAMP, start_s BIGINT, end_s BIGINT, interval_s INT, "
        + ", ".join(f"{name} ARRAY<DOUBLE>" for name in AIR_MEASURES)
    ),
    "extract_requests": (
        "request_id BIGINT, station_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
        "start_date DATE, end_date DATE, wanted ARRAY<STRING>"
    ),
    "daily_archive": f"station_id BIGINT, obs_date DATE, {double_columns_ddl(DAILY_MEASURES)}, qa_flags STRING",
    "report_files": (
        "file_id BIGINT, run_id BIGINT, station_id BIGINT, written_at TIMESTAMP, file_path STRING, json_text STRING"
    ),
    "stations": (
        "station_id BIGINT, station_name STRING, province STRING, city_id BIGINT, "
        "latitude DOUBLE, longitude DOUBLE, report_zone STRING"
    ),
    "holidays": "holiday_id BIGINT, holiday_name STRING, start_date DATE, end_date DATE",
    "custom_rules": (
        "rule_id STRING, measure_name STRING, min_value DOUBLE, max_value DOUBLE, max_measure STRING, "
        "hour_from INT, hour_to INT, remedy STRING"
    ),
}
