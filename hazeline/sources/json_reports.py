"""Build JSON documents for rule summaries and impact reports, and parse them back into rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed
from hazeline.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_json_field,
    is_object,
    object_to_map,
    parse_with_sentinel,
    extract_json_document,
)
from hazeline.functions.sql import (
    array_of,
    pushdown_barrier,
    to_columns,
    literal,
    inline_rows,
)
from hazeline.rules import GENERAL_RULES, Feed
from hazeline.session import setting
from hazeline.sources.files import read_in_batches

SUMMARY_NAME = "qa_summary"
IMPACT_NAME = "qa_impact_report"
FILE_COLUMNS = ("file_id", "run_id", "station_id", "written_at")

# Nested structure of an impact report. Leaf values are column names in the impact table.
IMPACT_LAYOUT = {
    "initial_state": {
        "weather_rows": "weather_rows",
        "air_quality_rows": "air_rows",
        "weather_nan_cells": "weather_nan_cells",
        "air_quality_nan_cells": "air_nan_cells",
    },
    "cleaning_actions": {
        "rows_deleted_duplicates": {
            "weather": "weather_duplicates",
            "air_quality": "air_duplicates",
        },
        "cells_nullified_by_qa": {
            "weather": "weather_nullified",
            "air_quality": "air_nullified",
        },
        "cells_corrected_by_qa": {
            "W-LOGIC-1 (wdir=0)": "weather_corrected",
            "AQ-LOGIC-2 (uv_index=0)": "air_corrected",
        },
    },
    "fill_actions": {
        "resampling_effect": {
            "weather_rows_hourly": "weather_rows_hourly",
            "air_rows_hourly": "air_rows_hourly",
            "daily_rows": "daily_rows",
        },
        "precipitation_filled_zero": "precipitation_filled_zero",
        "cells_interpolated_linear": {
            "weather": "weather_interpolated",
            "air": "air_interpolated",
        },
    },
    "final_state": {
        "total_rows": "total_rows",
        "total_columns": "total_columns",
        "remaining_nan_cells": "remaining_nan_cells",
    },
}

_DUPLICATES_DROPPED_PATH = "cleaning_actions.rows_deleted_duplicates"
_CELLS_NULLIFIED_PATH = "cleaning_actions.cells_nullified_by_qa"
_CELLS_CORRECTED_PATH = "cleaning_actions.cells_corrected_by_qa"
_CELLS_INTERPOLATED_PATH = "fill_actions.cells_interpolated_linear"

# Counters in a merged report: ID suffix after "IMPACT-", description, and the JSON paths to try in an impact report.
IMPACT_COUNTERS = (
    ("INIT-WEATHER-ROWS", "Weather rows received", "initial_state.weather_rows"),
    ("INIT-AIR-ROWS", "Air-quality rows received", "initial_state.air_quality_rows"),
    (
        "INIT-WEATHER-NAN",
        "Weather cells missing on arrival",
        "initial_state.weather_nan_cells",
    ),
    (
        "INIT-AIR-NAN",
        "Air-quality cells missing on arrival",
        "initial_state.air_quality_nan_cells",
    ),
    (
        "CLEAN-DUP-WEATHER",
        "Repeated weather rows dropped",
        f"{_DUPLICATES_DROPPED_PATH}.weather",
    ),
    (
        "CLEAN-DUP-AIR",
        "Repeated air-quality rows dropped",
        f"{_DUPLICATES_DROPPED_PATH}.air_quality",
    ),
    (
        "CLEAN-NULL-WEATHER",
        "Net weather cells blanked by rules",
        f"{_CELLS_NULLIFIED_PATH}.weather",
    ),
    (
        "CLEAN-NULL-AIR",
        "Net air-quality cells blanked by rules",
        f"{_CELLS_NULLIFIED_PATH}.air_quality",
    ),
    (
        "FILL-PRECIP-ZERO",
        "Daily rain cells filled with 0",
        "fill_actions.precipitation_filled_zero",
    ),
    (
        "FILL-INTERP-WEATHER",
        "Daily weather cells interpolated",
        f"{_CELLS_INTERPOLATED_PATH}.weather",
    ),
    (
        "FILL-INTERP-AIR",
        "Daily air-quality cells interpolated",
        f"{_CELLS_INTERPOLATED_PATH}.air_quality",
        f"{_CELLS_INTERPOLATED_PATH}.air",
    ),
    ("FINAL-ROWS", "Rows in the daily table", "final_state.total_rows"),
    (
        "FINAL-NAN",
        "Cells still missing in the daily table",
        "final_state.remaining_nan_cells",
    ),
)


def build_summary_documents(summary_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Pivot the summary to one row per station and `report` (dataset and rule group), with one column per rule."""
    rule_ids = [
        *(rule.rule_id for feed in feeds for rule in feed.rules),
        *GENERAL_RULES,
    ]
    grouped = summary_df.groupBy(
        "station_id",
        *to_columns(f"concat_ws('_', '{SUMMARY_NAME}', dataset, rule_group) AS report"),
    )
    return grouped.pivot("rule_id", rule_ids).agg(
        *to_columns("first(struct(description, hit_count AS count, percentage))")
    )


def build_impact_documents(impact_df: DataFrame) -> DataFrame:
    """Convert each impact row to a `report`, nesting its counters in one struct column per section."""

    def build_fields(layout: dict) -> list[str]:
        exprs = (
            (
                node
                if isinstance(node, str)
                else f"struct({', '.join(build_fields(node))})"
            )
            for node in layout.values()
        )
        return [f"{expr} AS `{key}`" for key, expr in zip(layout, exprs)]

    return impact_df.selectExpr(
        "station_id", f"'{IMPACT_NAME}' AS report", *build_fields(IMPACT_LAYOUT)
    )


def unpivot_impact(impact_df: DataFrame) -> DataFrame:
    """Unpivot an impact table into the counter rows that merging its reports would produce."""

    def resolve_path(path: str) -> str | dict:
        return reduce(dict.get, path.split("."), IMPACT_LAYOUT)

    counters = [
        (label, description, resolve_path(paths[-1]))
        for label, description, *paths in IMPACT_COUNTERS
    ]
    counters += [
        (f"CLEAN-CORRECT-{key}", f"Cells corrected by {key}", name)
        for key, name in resolve_path(_CELLS_CORRECTED_PATH).items()
    ]
    rows_expr = inline_rows(
        f"{literal(f'IMPACT-{label}')} AS report_id, {literal(description)} AS description, {name} AS hit_count"
        for label, description, name in counters
    )
    return impact_df.selectExpr("station_id", rows_expr)


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON reports under `path` into the `report_files` schema, treating each station's reports as one run."""
    partition_template = "regexp_extract(_metadata.file_path, '/station_id=([^/]+)/report=([^/]+)/[^/]+$', {})"

    def read_batch(paths: list[str]) -> DataFrame:
        return spark.read.text(
            paths, wholetext=True, recursiveFileLookup=True
        ).selectExpr(
            f"bigint({partition_template.format(1)}) AS station_id",
            "station_id AS run_id",
            f"concat(station_id, '/', {partition_template.format(2)}, '.json') AS file_path",
            "xxhash64(file_path) AS file_id",
            "_metadata.file_modification_time AS written_at",
            "value AS json_text",
        )

    return read_in_batches(
        spark, path, lambda paths: read_batch(paths).hint("rebalance")
    )


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Classify report files by name and parse them once into `kind`, `dataset`, `document` and, if invalid, `reason`.

    For duplicate JSON keys the last value is kept. By default Spark rejects such documents.
    """
    with setting(files_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return checkpointed(_parse_report_files(files_df))


def _parse_report_files(files_df: DataFrame) -> DataFrame:
    file_name = "substring_index(file_path, '/', -1)"
    classified_df = files_df.selectExpr(
        "*",
        f"""CASE
            WHEN contains({file_name}, '{SUMMARY_NAME}') THEN 'summary'
            WHEN contains({file_name}, '{IMPACT_NAME}') THEN 'impact'
        END AS kind""",
    )
    entries_are_objects = f"forall(map_values({object_to_map('document')}), entry -> {is_object('entry')})"
    parsed_df = classified_df.selectExpr(
        "*", f"{parse_with_sentinel('json_text')} AS sealed"
    )
    return parsed_df.selectExpr(
        "*",
        pushdown_barrier(f"{extract_json_document('sealed', 'json_text')} AS document"),
    ).selectExpr(
        *FILE_COLUMNS,
        "file_path",
        "kind",
        "document",
        f"""CASE
            WHEN kind = 'summary' AND contains({file_name}, 'weather') THEN 'weather'
            WHEN kind = 'summary' AND contains({file_name}, 'air_quality') THEN 'air_quality'
        END AS dataset""",
        f"""CASE
            WHEN kind IS NULL THEN 'unknown_name'
            WHEN json_text IS NULL OR json_text = '' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN kind = 'summary' AND NOT coalesce({entries_are_objects}, false) THEN 'wrong_shape'
        END AS reason""",
    )


def select_skipped_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the skipped report files with their rejection `reason`."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *FILE_COLUMNS, "file_path", "reason"
    )


def _field_or_default(value: str, cast_fn: Callable[[str], str], default: str) -> str:
    """Build SQL that casts a field, yielding `default` if it is missing and null if it is JSON null or the wrong type."""
    return f"if({value} IS NULL, {default}, {cast_fn(value)})"


def _summary_entries_sql() -> str:
    return f"""transform(map_entries({object_to_map("document")}), entry -> struct(
        entry.key AS report_id,
        {_field_or_default(get_json_field("entry.value", "description"), as_string, "'N/A'")} AS description,
        {_field_or_default(get_json_field("entry.value", "count"), as_integer, "0L")} AS hit_count,
        {_field_or_default(get_json_field("entry.value", "percentage"), as_number, "0D")} AS percentage
    ))"""


def _impact_entries_sql() -> str:
    def build_entry(label: str, description: str, value: str) -> str:
        return f"""struct(
            'IMPACT-' || {label} AS report_id,
            {description} AS description,
            {_field_or_default(value, as_integer, "0L")} AS hit_count,
            double(NULL) AS percentage
        )"""

    fixed_entries = array_of(
        build_entry(
            literal(label),
            literal(description),
            f"coalesce({', '.join(get_json_field('document', path) for path in paths)})",
        )
        for label, description, *paths in IMPACT_COUNTERS
    )
    correction_entry = build_entry(
        "'CLEAN-CORRECT-' || entry.key",
        "'Cells corrected by ' || entry.key",
        "entry.value",
    )
    correction_entries = f"transform(map_entries({object_to_map(get_json_field('document', _CELLS_CORRECTED_PATH))}), entry -> {correction_entry})"
    return f"concat({fixed_entries}, coalesce({correction_entries}, array()))"


def report_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode valid reports into one row per rule summary entry or impact counter.

    An impact report produces its fixed counters, plus one for each rule that corrected cells.
    """
    rows_expr = f"inline(if(kind = 'summary', {_summary_entries_sql()}, {_impact_entries_sql()}))"
    return parsed_df.filter("reason IS NULL").selectExpr(
        *FILE_COLUMNS, "kind", "dataset", rows_expr
    )
