"""Streaming jobs that ingest, clean and join readings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir, materialize
from hazeline.frames import join_without_broadcast, repartition_small_scan, union_all
from hazeline.functions.localtime import hours_between, local_date, month_start
from hazeline.functions.sql import to_columns, literal
from hazeline.operators.cleaning import clean_readings
from hazeline.rules import AIR, FEEDS, WEATHER, Feed
from hazeline.schema import HOURLY_MEASURES, READING_KEY, double_columns_ddl
from hazeline.session import map_concurrently, run_concurrently
from hazeline.sources import raw_csv
from hazeline.sources.commits import AppendTable, KeyedTable
from hazeline.sources.tables import stream_readings, stream_table
from hazeline.streaming.history import ReadingHistory
from hazeline.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest downloaded CSV files exactly once as they arrive, and track ingestion statistics per station and day.

    Appends to the `readings` and `rejected` tables, and returns the statistics in the `ledger` table.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_raw_files")
    line_columns_ddl = f"dataset STRING, file_id BIGINT, line_no INT, {double_columns_ddl(HOURLY_MEASURES)}, text_cells INT"
    history = ReadingHistory(spark, f"{job_dir}/readings", line_columns_ddl)
    rejected_table = AppendTable(spark, f"{job_dir}/rejected", raw_csv.REJECT_SCHEMA)
    ledger_table = KeyedTable(
        spark,
        f"{job_dir}/ledger",
        "station_id BIGINT, dataset STRING, obs_date DATE, file_count BIGINT, line_count BIGINT, reading_count BIGINT, "
        "first_time TIMESTAMP, last_time TIMESTAMP",
        ["station_id", "dataset", "obs_date"],
        part=month_start(),
    )

    def ingest_valid_lines(valid_df: DataFrame, batch_id: int) -> None:
        new_df = history.append(valid_df, batch_id)
        lines_df = history.whole_days(new_df, batch_id).selectExpr(
            "*", f"{local_date()} AS obs_date"
        )
        stats_df = lines_df.groupBy(*ledger_table.key).agg(
            *to_columns(
                "count(DISTINCT file_id) AS file_count",
                "count(*) AS line_count",
                "count(DISTINCT obs_time) AS reading_count",
                "min(obs_time) AS first_time",
                "max(obs_time) AS last_time",
            )
        )
        ledger_table.upsert(stats_df, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpointed(
            raw_csv.parse_lines(repartition_small_scan(batch_df, "file_id"))
        )
        run_concurrently(
            spark,
            lambda: ingest_valid_lines(parsed_df.filter("reason IS NULL"), batch_id),
            lambda: rejected_table.append(raw_csv.select_rejects(parsed_df), batch_id),
        )

    run_stream(
        stream_table(spark, data_dir, "raw_files", pace.files_per_batch),
        job_dir,
        process_batch,
        pace,
    )
    return ledger_table.read()


def stream_clean_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag, deduplicate and repair weather readings as they arrive, and return the resulting `clean` table."""
    job_dir = resolve_job_dir(spark, output_dir, "stream_clean_weather")
    history = ReadingHistory(
        spark,
        f"{job_dir}/clean",
        f"seq BIGINT, {double_columns_ddl(WEATHER.measures)}, qa_flags STRING",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.admit(clean_readings(batch_df, WEATHER), batch_id)

    run_stream(
        stream_readings(spark, data_dir, WEATHER, pace.files_per_batch),
        job_dir,
        process_batch,
        pace,
    )
    return history.read()


def _get_pair_columns(feed: Feed) -> list[str]:
    """Return the columns that a feed contributes to a joined weather and air-quality row."""
    return [f"{feed.dataset}_at", *feed.measures]


def _pair_feed_readings(readings: DataFrame) -> DataFrame:
    """Clean both feeds and pivot them to one row per station and time, using a single shuffle.

    Each feed contributes its `_get_pair_columns` and a `<dataset>_seq` column.
    """
    # Each row has only its own feed's measures, so the other feed's rules never match it.
    combined_feed = replace(
        WEATHER, measures=HOURLY_MEASURES, rules=(*WEATHER.rules, *AIR.rules)
    )
    clean_df = clean_readings(readings, combined_feed, keys=[*READING_KEY, "dataset"])
    arrival_aggs = (
        f"max({column}) FILTER (WHERE dataset = {literal(feed.dataset)}) AS {feed.dataset}_{suffix}"
        for feed in FEEDS
        for column, suffix in (("seq", "seq"), ("received_at", "at"))
    )
    measure_aggs = (f"max({name}) AS {name}" for name in HOURLY_MEASURES)
    return (
        clean_df.groupBy(*READING_KEY, "local_day")
        .agg(*to_columns(*arrival_aggs, *measure_aggs))
        .drop("local_day")
    )


def stream_weather_air_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    wait_hours: int = 72,
) -> DataFrame:
    """Join clean weather and air-quality readings on station and time as the two feeds arrive.

    Readings received more than `wait_hours` after their observation time go to the `too_late` table and are excluded
    from the join. The rest are buffered in one state table per feed, so either feed can run arbitrarily far ahead.
    Returns the `pairs` table.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_weather_air_pairs")
    readings_stream = union_all(
        stream_readings(spark, data_dir, feed, pace.files_per_batch).selectExpr(
            "*", f"'{feed.dataset}' AS dataset"
        )
        for feed in FEEDS
    )
    is_too_late = f"{hours_between('obs_time', 'received_at')} > {wait_hours}"
    too_late_table = AppendTable(spark, f"{job_dir}/too_late", readings_stream.schema)
    pairs_history = ReadingHistory(
        spark,
        f"{job_dir}/pairs",
        f"paired_at TIMESTAMP, {double_columns_ddl(HOURLY_MEASURES)}",
    )

    def get_feed_history(feed: Feed) -> ReadingHistory:
        columns_ddl = f"seq BIGINT, {feed.dataset}_at TIMESTAMP, {double_columns_ddl(feed.measures)}"
        return ReadingHistory(spark, f"{job_dir}/{feed.dataset}", columns_ddl)

    def join_feeds(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_pair_feed_readings(batch_df.filter(f"NOT {is_too_late}")))

        def update_feed_history(feed: Feed) -> None:
            feed_df = new_df.selectExpr(
                *READING_KEY, f"{feed.dataset}_seq AS seq", *_get_pair_columns(feed)
            )
            get_feed_history(feed).admit(
                feed_df.filter(f"{feed.dataset}_at IS NOT NULL"), batch_id
            )

        map_concurrently(spark, update_feed_history, FEEDS)
        joined_df = new_df.dropna(subset=READING_KEY)
        pair_exprs = []
        for feed in FEEDS:
            previous_df = (
                get_feed_history(feed)
                .around(new_df, batch_id)
                .selectExpr(*READING_KEY, f"struct(*) AS old_{feed.dataset}")
            )
            joined_df = join_without_broadcast(
                joined_df, previous_df, READING_KEY, "left"
            )
            pair_exprs += (
                f"nvl2(old_{feed.dataset}, old_{feed.dataset}.{name}, {name}) AS {name}"
                for name in _get_pair_columns(feed)
            )
        # Emit a pair only in the first batch in which both sides of the join are available.
        candidates_df = joined_df.filter(
            "old_weather IS NULL OR old_air_quality IS NULL"
        ).selectExpr(*READING_KEY, *pair_exprs)
        matched_df = candidates_df.dropna(subset=["weather_at", "air_quality_at"])
        pairs_history.append(
            matched_df.selectExpr(
                "*", "greatest(weather_at, air_quality_at) AS paired_at"
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: join_feeds(batch_df, batch_id),
            lambda: too_late_table.append(batch_df.filter(is_too_late), batch_id),
        )

    run_stream(readings_stream, job_dir, process_batch, pace)
    return pairs_history.read()
