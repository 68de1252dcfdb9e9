"""Streaming jobs that monitor station network health and current conditions."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import union_all
from hazeline.functions.flags import pack_flags
from hazeline.functions.localtime import (
    hour_start,
    hours_between,
    local_month,
    time_bucket,
)
from hazeline.functions.measures import percentage
from hazeline.functions.sql import array_of, to_columns, literal
from hazeline.operators.cleaning import repair_expr, rule_ids
from hazeline.operators.repeats import deduplicate
from hazeline.operators.sequences import merge_spans
from hazeline.rules import AIR, FEEDS, WEATHER
from hazeline.schema import MONTH_KEY, READING_KEY, STATION_KEY
from hazeline.session import map_concurrently
from hazeline.sources.commits import KeyedTable
from hazeline.sources.tables import stream_readings
from hazeline.streaming.history import ReadingHistory
from hazeline.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_rule_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count the incoming readings that violate each rule, per feed and arrival hour, and return the `counts` table.

    That table is the only state required: each batch adds its counts to the stored totals for the affected hours.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_rule_counts")
    counts_table = KeyedTable(
        spark,
        f"{job_dir}/counts",
        "dataset STRING, hour_start TIMESTAMP, rule_id STRING, row_count BIGINT, hit_count BIGINT, percentage DOUBLE",
        ["dataset", "hour_start", "rule_id"],
        part=local_month("hour_start"),
    )
    flagged_stream = union_all(
        stream_readings(spark, data_dir, feed, pace.files_per_batch).selectExpr(
            f"{literal(feed.dataset)} AS dataset",
            f"{hour_start(time_bucket('received_at'))} AS hour_start",
            f"{pack_flags([rule.condition for rule in feed.row_rules()])} AS flag_bits",
        )
        for feed in FEEDS
    )
    bit_positions = range(max(len(feed.row_rules()) for feed in FEEDS))
    hit_counts_expr = array_of(
        f"sum(getbit(flag_bits, {position}))" for position in bit_positions
    )
    rule_id_cases = " ".join(
        f"WHEN '{feed.dataset}' THEN {array_of(map(literal, rule_ids(feed.row_rules())))}"
        for feed in FEEDS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy("dataset", "hour_start").agg(
            *to_columns("count(*) AS row_count", f"{hit_counts_expr} AS hits")
        )
        per_rule_df = checkpointed(hourly_df).selectExpr(
            "*", f"posexplode(CASE dataset {rule_id_cases} END) AS (position, rule_id)"
        )
        new_df = per_rule_df.selectExpr(
            *counts_table.key, "row_count", "hits[position] AS hit_count"
        )
        grouped_counts = union_all(
            [
                new_df,
                counts_table.matching(
                    new_df.select(*counts_table.key), before=batch_id
                ),
            ]
        ).groupBy(*counts_table.key)
        totals_df = grouped_counts.agg(
            *to_columns("sum(row_count) AS row_count", "sum(hit_count) AS hit_count")
        )
        counts_table.upsert(
            totals_df.selectExpr(
                "*", f"{percentage('hit_count', 'row_count')} AS percentage"
            ),
            batch_id,
        )

    run_stream(flagged_stream, job_dir, process_batch, pace)
    return counts_table.read()


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    silence_hours: int = 3,
) -> DataFrame:
    """Track outages, defined as gaps of more than `silence_hours` between a weather station's readings.

    The `outages` table stores each month's uptime intervals, from `working_since` to `last_seen`, along with the start
    of the next interval in that month. It is the only state required: late readings extend, add or merge intervals
    within their own month, which shortens, splits or retracts outages. The result also includes outages that cross a
    month boundary.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_outages")
    outages_table = KeyedTable(
        spark,
        f"{job_dir}/outages",
        "station_id BIGINT, month_start DATE, working_since TIMESTAMP, last_seen TIMESTAMP, resumed_at TIMESTAMP",
        [*MONTH_KEY, "working_since"],
        part="month_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = outages_table.matching(
            batch_df.select(*MONTH_KEY), before=batch_id
        )
        existing_spans_df = existing_df.selectExpr(
            *MONTH_KEY, "working_since AS start_time", "last_seen AS end_time"
        )
        merged_df = merge_spans(
            existing_spans_df.unionByName(batch_df), silence_hours, keys=MONTH_KEY
        ).selectExpr(
            *MONTH_KEY,
            "start_time AS working_since",
            "end_time AS last_seen",
            "lead(start_time) OVER (PARTITION BY station_id, month_start ORDER BY start_time) AS resumed_at",
        )
        outages_table.revise(existing_df, merged_df, batch_id)

    heartbeat_stream = stream_readings(
        spark, data_dir, WEATHER, pace.files_per_batch
    ).selectExpr(
        "station_id",
        f"{local_month()} AS month_start",
        "obs_time AS start_time",
        "obs_time AS end_time",
    )
    run_stream(heartbeat_stream, job_dir, process_batch, pace)
    resumed_at_expr = "coalesce(resumed_at, lead(working_since) OVER (PARTITION BY station_id ORDER BY working_since))"
    return (
        outages_table.read()
        .selectExpr("station_id", "last_seen", f"{resumed_at_expr} AS resumed_at")
        .selectExpr("*", f"{hours_between('last_seen', 'resumed_at')} AS silent_hours")
        .filter(f"silent_hours > {silence_hours}")
    )


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each station's latest valid temperature and PM2.5 into the `conditions` table, and return it.

    A state table per measure tracks processed readings, so a valid duplicate of an invalid reading is still dropped.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_latest_conditions")
    measure_specs = {"temp": (WEATHER, "temp_time"), "pm2_5": (AIR, "pm_time")}
    conditions_table = KeyedTable(
        spark,
        f"{job_dir}/conditions",
        "station_id BIGINT, temp_time TIMESTAMP, temp DOUBLE, pm_time TIMESTAMP, pm2_5 DOUBLE",
        STATION_KEY,
    )
    latest_aggs = [
        agg_expr
        for measure, (_, time_col) in measure_specs.items()
        for agg_expr in (
            f"max({time_col}) AS {time_col}",
            f"max_by({measure}, {time_col}) AS {measure}",
        )
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def ingest_measure(measure: str) -> DataFrame:
            history = ReadingHistory(
                spark, f"{job_dir}/{measure}", "seq BIGINT, value DOUBLE"
            )
            valid_df = history.admit(
                deduplicate(batch_df.filter(f"measure_name = '{measure}'")), batch_id
            ).dropna(subset="value")
            return valid_df.selectExpr(
                "station_id",
                f"obs_time AS {measure_specs[measure][1]}",
                f"value AS {measure}",
            )

        new_df = union_all(map_concurrently(spark, ingest_measure, measure_specs))
        combined_df = union_all(
            [
                new_df,
                conditions_table.matching(new_df.select("station_id"), before=batch_id),
            ]
        )
        conditions_table.upsert(
            combined_df.groupBy("station_id").agg(*to_columns(*latest_aggs)), batch_id
        )

    values_stream = union_all(
        stream_readings(spark, data_dir, feed, pace.files_per_batch).selectExpr(
            *READING_KEY,
            "seq",
            f"'{measure}' AS measure_name",
            f"{repair_expr(measure, feed.rules)} AS value",
        )
        for measure, (feed, _) in measure_specs.items()
    )
    run_stream(values_stream, job_dir, process_batch, pace)
    return conditions_table.read()
