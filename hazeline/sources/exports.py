"""Writers for Parquet tables and CSV and JSON exports, and a reader for exported rollups.

All writes use Spark's commit protocol and overwrite the job's previous output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hazeline.folders import RAW_LOCAL_FS_OPTIONS
from hazeline.frames import get_shuffle_partitions, repartition_by_keys
from hazeline.functions.csv_text import extract_date_text
from hazeline.functions.localtime import LOCAL_ZONE, day_start, time_text
from hazeline.functions.measures import export_rounded
from hazeline.functions.sql import literal
from hazeline.schema import DAILY_MEASURES, double_columns_ddl
from hazeline.sources.files import read_in_batches

# Fewer lines than this don't justify the overhead of a separate task.
_LINES_PER_TASK = 1000

_WRITE_OPTIONS = {
    # Readers rely on the _SUCCESS marker to detect complete output.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Static overwrite also deletes stale partitions for stations that are missing from a rerun.
    "partitionOverwriteMode": "static",
    **RAW_LOCAL_FS_OPTIONS,
}

# Standard CSV: escape quotes by doubling, preserve whitespace, and write nulls and empty strings as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps each rollup grain to the period column exported as `time` and the schema of the remaining columns.
ROLLUP_FILES = {
    "daily": ("obs_date", f"{double_columns_ddl(DAILY_MEASURES)}, qa_flags STRING"),
    "weekly": (
        "week_end",
        "pressure_mean DOUBLE, pressure_std DOUBLE, qa_flags STRING",
    ),
    "monthly": (
        "month_start",
        "temperature_mean DOUBLE, temperature_p50 DOUBLE, temperature_p95 DOUBLE, precipitation_total DOUBLE, "
        "rainy_days_count BIGINT, wind_speed_mean DOUBLE, pm2_5_mean DOUBLE, polluted_days_count BIGINT, "
        "qa_flags STRING, AQI_index_100 DOUBLE",
    ),
}


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the job's previous output."""
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
    overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers."""
    overwrite_writer(df).csv(path, **_CSV_OPTIONS)


def _write_sorted_csv(
    partitioned_df: DataFrame,
    path: str,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> None:
    sorted_df = partitioned_df.sortWithinPartitions(key, *order).selectExpr(
        key, *columns
    )
    overwrite_writer(sorted_df).partitionBy(key).csv(path, **_CSV_OPTIONS)


def write_partitioned_csv(
    df: DataFrame, path: str, key: str, order: Sequence[str], columns: Sequence[str]
) -> None:
    """Write the `columns` expressions as CSV with headers, partitioned by `key` and sorted by `order`.

    Rows are range-partitioned evenly across tasks. A key that spans several tasks gets one file from each, and file
    name order matches row order. `df` is evaluated more than once, so pass a written or checkpointed table.
    """
    num_partitions = min(df.count() // _LINES_PER_TASK + 1, get_shuffle_partitions(df))
    _write_sorted_csv(
        df.repartitionByRange(num_partitions, key, *order), path, key, order, columns
    )


def write_json_reports(documents_df: DataFrame, path: str) -> None:
    """Write each row's non-null columns as a single JSON file under `station_id=<id>/report=<name>`."""
    writer = overwrite_writer(
        repartition_by_keys(documents_df, "station_id")
    ).partitionBy("station_id", "report")
    writer.json(path, ignoreNullFields=True)


def write_json_texts(documents_df: DataFrame, path: str) -> None:
    """Write pre-serialized `json_text` in the `write_json_reports` layout. The JSON keys need not be known upfront."""
    texts_df = repartition_by_keys(
        documents_df.select("station_id", "report", "json_text"), "station_id"
    )
    overwrite_writer(texts_df).partitionBy("station_id", "report").text(path)


def round_for_export(df: DataFrame) -> DataFrame:
    """Round every double column to two decimal places."""
    return df.selectExpr(
        *(
            f"{export_rounded(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def write_rollup(
    df: DataFrame, folder: str, grain: str, zone: str = LOCAL_ZONE
) -> None:
    """Export a daily, weekly or monthly rollup as rounded CSV per station, timestamping periods at local midnight."""
    period_column, schema = ROLLUP_FILES[grain]
    headers = [column_ddl.split()[0] for column_ddl in schema.split(", ")]
    columns = [f"{time_text(day_start(period_column, literal(zone)), zone)} AS time"]
    columns += [f"{header.lower()} AS {header}" for header in headers]
    partitioned_df = repartition_by_keys(round_for_export(df), "station_id")
    _write_sorted_csv(
        partitioned_df, f"{folder}/{grain}", "station_id", [period_column], columns
    )


def read_rollup(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    """Read a rollup exported by `write_rollup`. Mismatched headers or malformed values fail the job."""
    period_column, schema = ROLLUP_FILES[grain]
    path = f"{folder}/{grain}"
    csv_options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(f"time STRING, {schema}, station_id BIGINT").options(
        basePath=path, **csv_options
    )
    df = read_in_batches(spark, path, reader.csv)
    value_exprs = [
        f"{header} AS {header.lower()}"
        for header in df.columns
        if header not in ("time", "station_id")
    ]
    return df.selectExpr(
        "station_id", f"{extract_date_text('time')} AS {period_column}", *value_exprs
    ).fillna({"qa_flags": ""})
