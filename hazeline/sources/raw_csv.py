"""Parse downloaded CSV files, each stored whole in a `csv_text` column, into lines and typed readings.

Spark's CSV reader can't handle a different header per file or preserve line numbers. Instead, headers are resolved
once per file and lines are parsed with built-in expressions, without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import exists
from hazeline.frames import repartition_small_scan
from hazeline.functions.csv_text import (
    is_missing_token,
    parse_number,
    parse_timestamp,
    split_fields,
)
from hazeline.functions.sql import any_of, array_of, pushdown_barrier, literal, total
from hazeline.schema import DATASET_MEASURES
from hazeline.sources.exports import write_table
from hazeline.sources.files import read_files
from hazeline.sources.tables import read_table, table_path

LINE_COLUMNS = ("file_id", "line_no", "station_id", "dataset", "obs_time")
REJECT_SCHEMA = "file_id BIGINT, station_id BIGINT, dataset STRING, line_no INT, reason STRING, line STRING"

_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")

# Measure names for a file's dataset. Both datasets share the same expressions, which address measures by index.
_MEASURE_NAMES_SQL = "CASE dataset {} END".format(
    " ".join(
        f"WHEN '{dataset}' THEN {array_of(map(literal, names))}"
        for dataset, names in DATASET_MEASURES.items()
    )
)
_MEASURE_INDICES = range(5)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files in `<station_id>/<dataset>/` directories under `path` into the `raw_files` schema.

    Every file produces a row, regardless of its name and even if it is empty. Within a station, `file_id` is ordered by
    modification time, then path, so the earliest download of a reading takes precedence.
    """
    return read_files(spark, path).selectExpr(
        "file_id",
        "try_cast(split_part(path, '/', -3) AS BIGINT) AS station_id",
        "split_part(path, '/', -2) AS dataset",
        "split_part(path, '/', -1) AS file_name",
        "text AS csv_text",
    )


def resolve_downloads_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the `raw_files` table, or of the plain `raw_files` directory if only that exists."""
    parquet_path = table_path(data_dir, "raw_files")
    csv_dir = f"{data_dir.rstrip('/')}/raw_files"
    return (
        csv_dir
        if not exists(spark, parquet_path) and exists(spark, csv_dir)
        else parquet_path
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded files, one row per file."""
    path = resolve_downloads_path(spark, data_dir)
    files_df = (
        read_table(spark, data_dir, "raw_files")
        if path.endswith(".parquet")
        else read_csv_folder(spark, path)
    )
    return repartition_small_scan(files_df, "file_id")


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed `header`, the positions of its time and measure columns, and a `reason` if invalid."""
    first_line = r"trim(TRAILING '\r' FROM substring_index(csv_text, '\n', 1))"
    without_bom = f"if(startswith(first_line, {_BYTE_ORDER_MARK}), substring(first_line, 2), first_line)"
    return (
        files_df.selectExpr(
            "*", f"{first_line} AS first_line", f"{_MEASURE_NAMES_SQL} AS measure_names"
        )
        .selectExpr("*", pushdown_barrier(f"{split_fields(without_bom)} AS header"))
        .selectExpr(
            "*",
            "size(header) AS width",
            "array_position(header, if(array_contains(header, 'time'), 'time', 'date')) AS time_field",
            *(
                f"array_position(header, measure_names[{index}]) AS field_{index}"
                for index in _MEASURE_INDICES
            ),
            f"""CASE
                WHEN csv_text IS NULL OR csv_text = '' THEN 'empty'
                WHEN station_id IS NULL THEN 'unknown_station'
                WHEN measure_names IS NULL THEN 'unknown_dataset'
                WHEN time_field = 0 THEN 'no_time_column'
                WHEN {any_of(f"field_{index} = 0" for index in _MEASURE_INDICES)} THEN 'missing_measure_column'
            END AS reason""",
        )
    )


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line of each valid file, and one row with null `line_no` per invalid file.

    Rejected rows have a `reason`. Accepted rows have `time_text`, `obs_time` and a trimmed `text_<n>` for the dataset's
    n-th measure. The header is line 1.
    """

    def get_cell(position: str) -> str:
        return f"coalesce(get(fields, int({position}) - 1), '')"

    lines_expr = r"if(reason IS NULL, split(replace(csv_text, '\r\n', '\n'), '\n'), array(first_line))"
    line_reason = "CASE WHEN size(fields) > width THEN 'long_line' WHEN obs_time IS NULL THEN 'bad_time' END"
    return (
        validate_headers(files_df)
        .selectExpr("*", f"posexplode({lines_expr}) AS (position, line)")
        .filter("reason IS NOT NULL OR position > 0 AND line != ''")
        .selectExpr(
            "*",
            f"{split_fields('line')} AS fields",
            f"{get_cell('time_field')} AS time_text",
        )
        .selectExpr(
            "*", pushdown_barrier(f"{parse_timestamp('time_text')} AS obs_time")
        )
        .selectExpr(
            "file_id",
            "if(reason IS NULL, position + 1, NULL) AS line_no",
            "station_id",
            "dataset",
            "obs_time",
            "time_text",
            "line",
            f"coalesce(reason, {line_reason}) AS reason",
            *(
                f"trim({get_cell(f'field_{index}')}) AS text_{index}"
                for index in _MEASURE_INDICES
            ),
        )
    )


def _with_parsed_values(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "*",
        *(
            f"{parse_number(f'text_{index}')} AS value_{index}"
            for index in _MEASURE_INDICES
        ),
    )


def _is_non_numeric(index: int) -> str:
    return f"(value_{index} IS NULL AND NOT {is_missing_token(f'text_{index}')})"


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Run `validate_lines` and parse both datasets' measures as numbers, keeping the raw `line` only for rejected rows.

    The `text_cells` column counts a line's measures that are null because they held non-numeric text.
    """
    measure_exprs = (
        f"if(dataset = {literal(dataset)} AND reason IS NULL, value_{index}, NULL) AS {name}"
        for dataset, names in DATASET_MEASURES.items()
        for index, name in enumerate(names)
    )
    return _with_parsed_values(validate_lines(files_df)).selectExpr(
        *LINE_COLUMNS,
        *measure_exprs,
        f"{total(f'int({_is_non_numeric(index)})' for index in _MEASURE_INDICES)} AS text_cells",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
    )


def select_accepted_readings(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Select a dataset's accepted readings from the output of `parse_lines`."""
    accepted_df = lines_df.filter(f"dataset = {literal(dataset)} AND reason IS NULL")
    return accepted_df.select(
        *LINE_COLUMNS, *DATASET_MEASURES[dataset], "text_cells"
    ).drop("dataset")


def select_rejects(lines_df: DataFrame) -> DataFrame:
    """Select the rejected files and lines from the output of `validate_lines` or `parse_lines`."""
    return lines_df.filter("reason IS NOT NULL").select(
        "file_id", "station_id", "dataset", "line_no", "reason", "line"
    )


def find_non_numeric_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per measure cell in an accepted line that is neither a number nor a missing-value token."""
    non_numeric_texts = array_of(
        f"if({_is_non_numeric(index)}, text_{index}, NULL)"
        for index in _MEASURE_INDICES
    )
    return (
        _with_parsed_values(validate_lines(files_df).filter("reason IS NULL"))
        .selectExpr(
            *LINE_COLUMNS, f"posexplode({non_numeric_texts}) AS (slot, cell_text)"
        )
        .filter("cell_text IS NOT NULL")
        .selectExpr(
            *LINE_COLUMNS,
            f"get({_MEASURE_NAMES_SQL}, slot) AS measure_name",
            "cell_text",
        )
    )


def load_lines(files_df: DataFrame, path: str) -> dict[str, DataFrame]:
    """Parse files in one pass into the `table=weather`, `table=air_quality` and `table=rejected` partitions of `path`.

    Returns the stored readings, keyed by dataset.
    """
    lines_df = parse_lines(files_df).selectExpr(
        "*", "if(reason IS NULL, dataset, 'rejected') AS table"
    )
    stored_df = write_table(lines_df, path, partition_by=["table"])
    return {
        dataset: select_accepted_readings(
            stored_df.filter(f"table = {literal(dataset)}"), dataset
        )
        for dataset in DATASET_MEASURES
    }
