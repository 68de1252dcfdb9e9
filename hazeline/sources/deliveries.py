"""Readers for directories of daily CSV files and JSON reports, delivered externally or written by this project's jobs.

A file's station ID comes from a `station_id=<n>` directory in its path, falling back to a numeric directory or file
name and then to the caller's default. A report's run ID comes from a `run_id=<n>` directory, falling back to its
station ID.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.csv_text import (
    is_missing_token,
    parse_number,
    split_fields,
    extract_date_text,
)
from hazeline.functions.sql import any_of, array_of, pushdown_barrier, literal
from hazeline.schema import DAILY_MEASURES
from hazeline.sources.files import read_files

_DATE_PATTERN = literal(r"\A\d{4}-\d\d-\d\d(?:[ T]|\z)")


def _extract_path_number(path: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({path}, {literal(pattern)}) AS BIGINT)"


def _read_station_files(spark: SparkSession, folder: str, station_id: int) -> DataFrame:
    relative_path = f"substring_index(path, {literal('/' + folder.rstrip('/').rpartition('/')[2] + '/')}, -1)"
    id_from_partition = _extract_path_number("path", r"/station_id=(-?\d+)/")
    id_from_name = _extract_path_number(relative_path, r"(?:^|/)(\d+)(?:/|\.\w+$)")
    return read_files(spark, folder).selectExpr(
        "*",
        f"coalesce({id_from_partition}, {id_from_name}, {station_id}L) AS station_id",
    )


def read_delivered_reports(
    spark: SparkSession, folder: str, station_id: int = 0
) -> DataFrame:
    """Read all files under `folder` into the `report_files` schema, using any `report=<name>` parent as the file name."""
    return _read_station_files(spark, folder, station_id).selectExpr(
        "file_id",
        f"coalesce({_extract_path_number('path', r'/run_id=(-?\d+)/')}, station_id) AS run_id",
        "station_id",
        "written_at",
        "regexp_replace(path, '(/report=[^/]+)/[^/]+$', '$1') AS file_path",
        "text AS json_text",
    )


def read_delivered_days(
    spark: SparkSession, folder: str, station_id: int = 0
) -> DataFrame:
    """Parse the daily CSV files under `folder` into one row per data line, or one with null `line_no` per invalid file.

    Columns are resolved by header name, in any order. Valid rows hold the daily measures and `obs_date` as written,
    ignoring any UTC offset. Invalid rows have a rejection `reason`.
    """
    lines_expr = rf"split(replace(trim(LEADING {literal('\N{BYTE ORDER MARK}')} FROM text), '\r\n', '\n'), '\n')"
    required_columns = array_of(map(literal, ("time", *DAILY_MEASURES)))
    indices_expr = f"transform({required_columns}, name -> int(array_position(header, name)) - 1) AS places"
    cells_expr = f"transform(slice(places, 2, {len(DAILY_MEASURES)}), place -> trim(get(fields, place))) AS cells"
    has_non_numeric = f"size(filter(cells, (cell, no) -> numbers[no] IS NULL AND NOT {is_missing_token('cell')})) > 0"
    file_reason = "CASE WHEN text = '' THEN 'empty' WHEN array_min(places) < 0 THEN 'missing_column' END"
    line_reason = f"""CASE WHEN size(fields) != width THEN 'wrong_width' WHEN obs_date IS NULL THEN 'bad_time'
        WHEN {has_non_numeric} THEN 'not_a_number' END"""
    return (
        _read_station_files(spark, folder, station_id)
        .selectExpr("*", pushdown_barrier(f"{lines_expr} AS lines"))
        .selectExpr("*", pushdown_barrier(f"{split_fields('lines[0]')} AS header"))
        .selectExpr("*", pushdown_barrier(indices_expr, "size(header) AS width"))
        .selectExpr("*", f"{file_reason} AS reason")
        .selectExpr(
            "* EXCEPT (text, lines)",
            "posexplode(if(reason IS NULL, lines, array(''))) AS (position, line)",
        )
        .filter("reason IS NOT NULL OR position > 0 AND line != ''")
        .selectExpr("*", pushdown_barrier(f"{split_fields('line')} AS fields"))
        .selectExpr(
            "*", pushdown_barrier("trim(get(fields, places[0])) AS time", cells_expr)
        )
        .selectExpr(
            "*",
            pushdown_barrier(
                f"if(time RLIKE {_DATE_PATTERN}, {extract_date_text('time')}, NULL) AS obs_date",
                f"transform(cells, cell -> {parse_number('cell')}) AS numbers",
            ),
        )
        .selectExpr(
            "file_id",
            "path AS file_path",
            "if(reason IS NULL, position + 1, NULL) AS line_no",
            "station_id",
            "obs_date",
            *(
                f"numbers[{index}] AS {name}"
                for index, name in enumerate(DAILY_MEASURES)
            ),
            f"coalesce(reason, {line_reason}) AS reason",
        )
    )
