"""Streaming jobs for daily statistics, alerts and rain events, updated incrementally as late readings arrive."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir
from hazeline.functions.localtime import (
    hour_start,
    local_date,
    local_month,
    month_start,
    time_bucket,
)
from hazeline.functions.measures import is_polluted
from hazeline.functions.sql import to_columns
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.rain import merge_rain_events, extract_rain_spans
from hazeline.operators.rollups import compute_daily_statistics
from hazeline.rules import AIR, WEATHER
from hazeline.schema import DAY_KEY, MONTH_KEY, double_columns_ddl
from hazeline.sources.commits import KeyedTable
from hazeline.sources.tables import stream_readings
from hazeline.streaming.history import ReadingHistory, get_station_days
from hazeline.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_stream

ALERT_HOURS = 24


def stream_daily_air(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update daily air-quality statistics as readings arrive, and return the `daily` table.

    Exact percentiles can't be updated incrementally, so each day affected by a batch is recomputed from the
    `clean` table.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_daily_air")
    history = ReadingHistory(
        spark,
        f"{job_dir}/clean",
        f"seq BIGINT, {double_columns_ddl(AIR.measures)}, flag_bits BIGINT",
    )
    schema = f"station_id BIGINT, obs_date DATE, readings BIGINT, {double_columns_ddl(AIR.daily)}, qa_flags STRING"
    daily_table = KeyedTable(
        spark, f"{job_dir}/daily", schema, DAY_KEY, part=month_start()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history.admit(clean_readings(batch_df, AIR), batch_id)
        daily_table.upsert(
            compute_daily_statistics(history.whole_days(new_df, batch_id), AIR),
            batch_id,
        )

    run_stream(
        stream_readings(spark, data_dir, AIR, pace.files_per_batch),
        job_dir,
        process_batch,
        pace,
    )
    return daily_table.read()


def _aggregate_sliding_windows(clean_df: DataFrame) -> DataFrame:
    """Aggregate PM2.5 over sliding windows of `ALERT_HOURS` that start on the hour, using hourly pre-aggregates."""
    hourly_df = (
        clean_df.filter("pm2_5 IS NOT NULL")
        .groupBy("station_id", *to_columns(f"{time_bucket()} AS hour"))
        .agg(
            *to_columns(
                "count(*) AS readings", "sum(pm2_5) AS total", "max(pm2_5) AS peak"
            )
        )
    )
    # Fill the gap before each hour so that windows starting in an hour without readings are included.
    earliest_start_expr = f"greatest(lag(hour) OVER (PARTITION BY station_id ORDER BY hour) + 1, hour - {ALERT_HOURS - 1})"
    hourly_value_exprs = (
        f"if(start = hour, {name}, NULL) AS {name}"
        for name in ("readings", "total", "peak")
    )
    forward_window = f"OVER (PARTITION BY station_id ORDER BY start RANGE BETWEEN CURRENT ROW AND {ALERT_HOURS - 1} FOLLOWING)"
    return (
        hourly_df.selectExpr("*", f"{earliest_start_expr} AS earliest")
        .selectExpr("*", "explode(sequence(earliest, hour)) AS start")
        .selectExpr("station_id", "start", *hourly_value_exprs)
        .selectExpr(
            "station_id",
            f"{hour_start('start')} AS window_start",
            f"sum(readings) {forward_window} AS readings",
            f"sum(total) {forward_window} / sum(readings) {forward_window} AS pm2_5_mean",
            f"max(peak) {forward_window} AS pm2_5_max",
        )
    )


def stream_pm_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_readings: int = 18,
) -> DataFrame:
    """Raise an alert for every 24-hour sliding window in which a station's mean PM2.5 exceeds the limit.

    Late readings can update, raise or retract alerts for the windows that contain them. Returns the `alerts` table.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_pm_alerts")
    history = ReadingHistory(spark, f"{job_dir}/clean", "seq BIGINT, pm2_5 DOUBLE")
    alerts_table = KeyedTable(
        spark,
        f"{job_dir}/alerts",
        "station_id BIGINT, obs_date DATE, window_start TIMESTAMP, "
        "readings BIGINT, pm2_5_mean DOUBLE, pm2_5_max DOUBLE",
        [*DAY_KEY, "window_start"],
        part=month_start(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history.admit(clean_readings(batch_df, AIR), batch_id)
        # A reading falls in windows that start on the same day or the day before, and those end by the day after.
        start_days_df = get_station_days(new_df, shifts=(-1, 0))
        alerts_df = (
            _aggregate_sliding_windows(
                history.whole_days(new_df, batch_id, shifts=(-1, 0, 1))
            )
            .filter(f"readings >= {min_readings} AND {is_polluted()}")
            .selectExpr("*", f"{local_date('window_start')} AS obs_date")
            .join(start_days_df.hint("merge"), DAY_KEY, "left_semi")
        )
        alerts_table.revise(
            alerts_table.matching(start_days_df, before=batch_id), alerts_df, batch_id
        )

    run_stream(
        stream_readings(spark, data_dir, AIR, pace.files_per_batch),
        job_dir,
        process_batch,
        pace,
    )
    return alerts_table.read().drop("obs_date")


def stream_rain_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize readings with precipitation into rain events, merging events when a late reading fills their gap.

    New readings are merged into the stored events without reprocessing old readings. The `events` table splits events
    at month boundaries, so a batch updates only the affected months. Split events are merged again in the result.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_rain_events")
    history = ReadingHistory(spark, f"{job_dir}/clean", "seq BIGINT, prcp DOUBLE")
    events_table = KeyedTable(
        spark,
        f"{job_dir}/events",
        "station_id BIGINT, month_start DATE, start_time TIMESTAMP, end_time TIMESTAMP, "
        "wet_readings BIGINT, rain_total DOUBLE, rain_peak DOUBLE",
        [*MONTH_KEY, "start_time"],
        part="month_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rain_spans_df = extract_rain_spans(
            history.admit(clean_readings(batch_df, WEATHER), batch_id)
        )
        spans_with_month_df = rain_spans_df.selectExpr(
            "*", f"{local_month('start_time')} AS month_start"
        )
        existing_df = events_table.matching(
            spans_with_month_df.select(*MONTH_KEY), before=batch_id
        )
        events_table.revise(
            existing_df,
            merge_rain_events(
                existing_df.unionByName(spans_with_month_df), keys=MONTH_KEY
            ),
            batch_id,
        )

    run_stream(
        stream_readings(spark, data_dir, WEATHER, pace.files_per_batch),
        job_dir,
        process_batch,
        pace,
    )
    return merge_rain_events(events_table.read())
