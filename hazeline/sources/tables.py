"""Readers for the input tables, each stored at `<data_dir>/<name>.parquet` as a single file or a directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import exists
from hazeline.frames import union_all
from hazeline.functions.measures import nan_to_null
from hazeline.functions.sql import literal
from hazeline.rules import FEEDS, Feed
from hazeline.schema import DAILY_MEASURES, DAY_KEY, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest file first."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"There is no table at {table_path(data_dir, name)}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern also matches a single-file table.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def without_nan(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given measure columns."""
    return df.selectExpr(
        *(
            f"{nan_to_null(name)} AS {name}" if name in measures else name
            for name in df.columns
        )
    )


def read_readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw readings, replacing NaN with null."""
    return without_nan(read_table(spark, data_dir, feed.table), feed.measures)


def union_feed_results(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply `transform` to each feed's raw readings and union the results, with `dataset` as the first column."""
    return union_all(
        transform(read_readings(spark, data_dir, feed), feed).selectExpr(
            f"{literal(feed.dataset)} AS dataset", "*"
        )
        for feed in FEEDS
    )


def stream_readings(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's readings as a stream, replacing NaN with null."""
    return without_nan(
        stream_table(spark, data_dir, feed.table, files_per_batch), feed.measures
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily archive, deduplicated to one row per station and day, replacing NaN with null.

    Duplicates are combined map-side before the shuffle, so downstream each station's row count is bounded by the
    number of calendar days.
    """
    return without_nan(
        read_table(spark, data_dir, "daily_archive"), DAILY_MEASURES
    ).dropDuplicates(DAY_KEY)


def read_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holidays and explode each date range into one row per holiday and date."""
    holidays = read_table(spark, data_dir, "holidays").filter("start_date <= end_date")
    exploded_df = holidays.selectExpr(
        "*", "explode(sequence(0, datediff(end_date, start_date))) AS day_no"
    )
    return exploded_df.selectExpr(
        "holiday_id", "holiday_name", "date_add(start_date, day_no) AS obs_date"
    )
