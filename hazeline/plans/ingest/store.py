"""Merge downloads into stores that hold one reading per station and timestamp.

Each merge is a single atomic commit containing only the inserted or updated rows. It never rewrites the store and
reads only the affected month partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import join_without_broadcast, union_all
from hazeline.functions.localtime import local_month
from hazeline.operators.cleaning import arrival_order_columns
from hazeline.operators.repeats import deduplicate
from hazeline.rules import AIR, WEATHER
from hazeline.schema import READING_KEY, double_columns_ddl
from hazeline.session import run_concurrently
from hazeline.sources.commits import AppendTable, KeyedTable
from hazeline.sources.exports import write_table
from hazeline.sources.raw_csv import (
    parse_lines,
    read_downloads,
    select_accepted_readings,
)
from hazeline.sources.responses import (
    NEWEST_FIRST,
    expand_responses,
    find_invalid_responses,
)
from hazeline.sources.tables import read_readings, read_table


def open_weather_store(spark: SparkSession, path: str) -> AppendTable:
    """Open the append-only weather store, which keeps the first reading for each station and timestamp."""
    schema = f"station_id BIGINT, obs_time TIMESTAMP, origin STRING, file_id BIGINT, {double_columns_ddl(WEATHER.measures)}"
    return AppendTable(spark, path, schema, part=local_month())


def open_air_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the air-quality store, which keeps the latest download for each station and timestamp."""
    lineage_ddl = "outcome STRING, response_id BIGINT, fetched_at TIMESTAMP"
    schema = f"station_id BIGINT, obs_time TIMESTAMP, {lineage_ddl}, {double_columns_ddl(AIR.measures)}"
    return KeyedTable(spark, path, schema, READING_KEY, part=local_month())


def _insert_new_readings(store: AppendTable, readings: DataFrame) -> None:
    incoming = checkpointed(readings)
    store.append(
        join_without_broadcast(
            incoming, store.read(near=incoming), READING_KEY, "left_anti"
        ),
        store.next_commit(),
    )


def merge_readings(store: AppendTable, readings: DataFrame) -> None:
    """Deduplicate station weather readings, keeping the first per key, and insert those not yet in the store."""
    _insert_new_readings(
        store,
        deduplicate(readings).selectExpr(
            "*", "'store' AS origin", "bigint(NULL) AS file_id"
        ),
    )


def merge_files(store: AppendTable, files: DataFrame) -> None:
    """Deduplicate downloaded weather readings, keeping the first per key, and insert those not yet in the store."""
    lines = select_accepted_readings(parse_lines(files), WEATHER.dataset).drop(
        "text_cells"
    )
    _insert_new_readings(
        store,
        deduplicate(lines, order=arrival_order_columns(lines)).selectExpr(
            "*", "'file' AS origin"
        ),
    )


def upsert_readings(store: KeyedTable, readings: DataFrame) -> None:
    """Insert new station air readings. If a download already inserted the key, keep its row and mark it `updated`."""
    existing = store.read(near=readings)
    deduplicated = deduplicate(readings)
    inserts = join_without_broadcast(
        deduplicated, existing, READING_KEY, "left_anti"
    ).selectExpr("*", "'kept' AS outcome")
    updates = join_without_broadcast(
        existing.filter("outcome = 'inserted'").drop("outcome"),
        deduplicated,
        READING_KEY,
        "left_semi",
    )
    store.upsert(
        union_all([inserts, updates.selectExpr("*", "'updated' AS outcome")]),
        store.next_commit(),
    )


def upsert_responses(store: KeyedTable, responses: DataFrame) -> None:
    """Upsert readings from valid responses, skipping keys for which the store has the same or a newer download."""
    incoming = checkpointed(
        deduplicate(expand_responses(responses), order=NEWEST_FIRST)
    )
    existing = store.read(near=incoming).selectExpr(
        *READING_KEY, "struct(outcome, fetched_at, response_id) AS held"
    )
    upserts = (
        join_without_broadcast(incoming, existing, READING_KEY, "left")
        .filter(
            "held.response_id IS NULL OR (fetched_at, response_id) > (held.fetched_at, held.response_id)"
        )
        .selectExpr(
            "*",
            "if(held.outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
    )
    store.upsert(upserts, store.next_commit())


def merge_files_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge downloaded weather files into the store, inserting only new station and timestamp keys.

    Each run first syncs the `store` table with the hourly table. Returns the full store.
    """
    store = open_weather_store(
        spark, f"{resolve_job_dir(spark, output_dir, 'merge_files_into_store')}/store"
    )
    merge_readings(store, read_readings(spark, data_dir, WEATHER))
    merge_files(store, read_downloads(spark, data_dir))
    return store.read()


def upsert_air_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert air-quality responses into the store, keeping the latest download for each station and timestamp.

    Each run first syncs the `store` table with the hourly table. Responses that fail validation are written to
    `invalid`. Returns the full store, with each row marked `kept`, `updated` or `inserted`.
    """
    job_dir = resolve_job_dir(spark, output_dir, "upsert_air_responses")
    store = open_air_store(spark, f"{job_dir}/store")
    responses = read_table(spark, data_dir, "air_responses")
    run_concurrently(
        spark,
        lambda: upsert_readings(store, read_readings(spark, data_dir, AIR)),
        lambda: write_table(find_invalid_responses(responses), f"{job_dir}/invalid"),
    )
    upsert_responses(store, responses)
    return store.read().drop("fetched_at")
