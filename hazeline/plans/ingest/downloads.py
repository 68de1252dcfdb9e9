"""Load and audit downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import join_aggregate, union_all
from hazeline.functions.csv_text import extract_date_text, extract_offset_text
from hazeline.functions.localtime import LOCAL_ZONE, local_date, local_hour
from hazeline.functions.measures import percentage
from hazeline.functions.sql import to_columns, literal
from hazeline.schema import HOURLY_MEASURES
from hazeline.sources import raw_csv


def load_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Parse downloaded CSV files into typed readings in local time, without deduplicating.

    Writes one table per dataset under `loaded`, plus a table of rejected files and lines with their rejection reasons.
    """
    path = f"{resolve_job_dir(spark, output_dir, 'load_raw_files')}/loaded"
    readings_by_dataset = raw_csv.load_lines(
        raw_csv.read_downloads(spark, data_dir), path
    )
    readings = union_all(
        df.selectExpr("*", f"{literal(dataset)} AS dataset")
        for dataset, df in readings_by_dataset.items()
    )
    local_time_exprs = (
        f"{local_date(zone=zone)} AS local_date",
        f"{local_hour(zone=zone)} AS local_hour",
    )
    return readings.selectExpr(
        *raw_csv.LINE_COLUMNS, *local_time_exprs, *HOURLY_MEASURES
    )


def rejected_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloaded files and lines that fail validation, with their rejection reason and raw text."""
    return raw_csv.select_rejects(
        raw_csv.validate_lines(raw_csv.read_downloads(spark, data_dir))
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's status, time range and counts of accepted and rejected lines.

    `copy_of` is the ID of the first file with the same station, dataset and content. Duplicates are detected by
    SHA-256 digest to avoid joining on the full text.
    """
    files = raw_csv.read_downloads(spark, data_dir)
    count_cols = ("accepted_lines", "long_lines", "bad_time_lines", "repeated_times")
    line_stats = (
        raw_csv.validate_lines(files)
        .selectExpr(
            "file_id", "reason", "if(reason IS NULL, obs_time, NULL) AS obs_time"
        )
        .groupBy("file_id")
        .agg(
            *to_columns(
                "count(obs_time) AS accepted_lines",
                "count_if(reason = 'long_line') AS long_lines",
                "count_if(reason = 'bad_time') AS bad_time_lines",
                "count(obs_time) - count(DISTINCT obs_time) AS repeated_times",
                "min(obs_time) AS first_time",
                "max(obs_time) AS last_time",
            )
        )
    )
    duplicate_key = ["station_id", "dataset", "digest"]
    hashed_files = raw_csv.validate_headers(files).selectExpr(
        "*", "sha2(coalesce(csv_text, ''), 256) AS digest"
    )
    file_metadata = checkpointed(
        hashed_files.select("file_id", "reason", *duplicate_key)
    )
    originals = file_metadata.groupBy(*duplicate_key).agg(
        *to_columns("min(file_id) AS original")
    )
    status_expr = """CASE
        WHEN reason = 'empty' THEN 'empty'
        WHEN reason IS NOT NULL THEN 'bad_header'
        WHEN accepted_lines > 0 THEN 'ok'
        ELSE 'no_rows'
    END"""
    return (
        join_aggregate(file_metadata, originals, duplicate_key, "left")
        .join(line_stats, "file_id", "left")
        .selectExpr(
            "file_id",
            "station_id",
            "dataset",
            f"{status_expr} AS status",
            *(f"coalesce({name}, 0L) AS {name}" for name in count_cols),
            "first_time",
            "last_time",
            "if(accepted_lines > 0 AND original < file_id, original, NULL) AS copy_of",
        )
    )


def raw_timezone_check(
    spark: SparkSession, data_dir: str, offset: str = LOCAL_ZONE
) -> DataFrame:
    """Count valid lines per station, dataset and UTC offset, and flag offsets that differ from the expected one.

    `shifted_lines` counts the lines whose date in the raw timestamp differs from their local date.
    """
    valid_lines = raw_csv.validate_lines(
        raw_csv.read_downloads(spark, data_dir)
    ).filter("reason IS NULL")
    offset_expr = f"coalesce(nullif({extract_offset_text('time_text')}, ''), 'none') AS offset_text"
    is_date_shifted = f"{extract_date_text('time_text')} != {local_date(zone=offset)}"
    return (
        valid_lines.groupBy("station_id", "dataset", *to_columns(offset_expr))
        .agg(
            *to_columns(
                "count(*) AS line_count",
                f"count_if({is_date_shifted}) AS shifted_lines",
            )
        )
        .selectExpr(
            "station_id",
            "dataset",
            "offset_text",
            "line_count",
            f"{percentage('line_count', 'sum(line_count) OVER (PARTITION BY station_id, dataset)')} AS percentage",
            f"offset_text != {literal(offset)} AS flagged",
            "shifted_lines",
        )
    )


def non_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-numeric cells in the measure columns of downloaded files, excluding missing-value tokens."""
    cells = raw_csv.find_non_numeric_cells(raw_csv.read_downloads(spark, data_dir))
    return cells.select(
        "file_id", "line_no", "measure_name", "station_id", "obs_time", "cell_text"
    )
