"""Jobs that flatten stored JSON reports into tables, merge them per run and compare runs."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import repartition_small_scan
from hazeline.functions.sql import to_columns
from hazeline.session import run_concurrently
from hazeline.sources.exports import write_csv, write_partitioned_csv
from hazeline.sources.json_reports import (
    parse_reports,
    report_rows,
    select_skipped_reports,
)
from hazeline.sources.tables import read_table

MERGED_COLUMNS = (
    "report_id AS id",
    "description",
    "hit_count AS count",
    "percentage",
    "dataset",
)

_ROW_KEY = ("file_id", "report_id", "run_id", "station_id")


def _read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "report_files"), "file_id"
    )


def _load_parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(_read_report_files(spark, data_dir))


def _select_report_rows(parsed: DataFrame) -> DataFrame:
    return report_rows(parsed).select(
        *_ROW_KEY, "kind", "dataset", "description", "hit_count", "percentage"
    )


def _load_report_rows_by_kind(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return report_rows(_load_parsed_reports(spark, data_dir)).filter(f"kind = '{kind}'")


def merge_reports(report_files: DataFrame, job_dir: str) -> DataFrame:
    """Write the report rows as CSV per run to `merged`, list invalid files in `skipped`, and return the rows."""
    parsed = parse_reports(report_files)

    def write_merged_rows() -> DataFrame:
        rows = checkpointed(_select_report_rows(parsed))
        write_partitioned_csv(
            rows,
            f"{job_dir}/merged",
            "run_id",
            ["report_id", "file_id"],
            MERGED_COLUMNS,
        )
        return rows

    merged, _ = run_concurrently(
        report_files.sparkSession,
        write_merged_rows,
        lambda: write_csv(select_skipped_reports(parsed), f"{job_dir}/skipped"),
    )
    return merged


def flatten_rule_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored rule summaries to one row per file and rule. Missing fields default to `N/A` or 0."""
    return _load_report_rows_by_kind(spark, data_dir, "summary").select(
        *_ROW_KEY, "description", "hit_count", "percentage"
    )


def flatten_impact_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored impact reports to one row per file and counter. Missing counters default to 0."""
    return _load_report_rows_by_kind(spark, data_dir, "impact").select(
        *_ROW_KEY, "hit_count"
    )


def consolidate_qa_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each run's rule summaries and impact report into one report, skipping invalid files.

    Writes CSV per run, sorted by id, to `merged`, and the skipped files with their reasons to `skipped`.
    """
    return merge_reports(
        _read_report_files(spark, data_dir),
        resolve_job_dir(spark, output_dir, "consolidate_qa_reports"),
    )


def skipped_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report files that the merge skips, with the reason for each, so they can be requested again."""
    return select_skipped_reports(_load_parsed_reports(spark, data_dir))


def qa_report_preview(spark: SparkSession, data_dir: str, lines: int = 15) -> DataFrame:
    """Return the first `lines` rows of each run's merged report."""
    return (
        _select_report_rows(_load_parsed_reports(spark, data_dir))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY run_id ORDER BY report_id, file_id) AS line_no",
        )
        .filter(f"line_no <= {lines}")
        .select(
            "run_id",
            "line_no",
            "station_id",
            "file_id",
            "report_id",
            "dataset",
            "hit_count",
            "percentage",
        )
    )


def qa_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's violation count between a station's latest and previous cleaning runs."""
    rows = checkpointed(
        _load_report_rows_by_kind(spark, data_dir, "summary").select(
            *_ROW_KEY, "written_at", "hit_count"
        )
    )
    recency_window = (
        "OVER (PARTITION BY station_id ORDER BY written_at DESC, run_id DESC)"
    )
    last_two_runs = (
        rows.groupBy("station_id", "run_id")
        .agg(*to_columns("max(written_at) AS written_at"))
        .selectExpr("*", f"row_number() {recency_window} AS age")
        .filter("age <= 2")
        .groupBy("station_id")
        .agg(
            *to_columns(
                "max(if(age = 2, run_id, NULL)) AS previous_run",
                "max(if(age = 1, run_id, NULL)) AS latest_run",
            )
        )
        .filter("previous_run IS NOT NULL")
        .selectExpr("*", "explode(array(previous_run, latest_run)) AS run_id")
    )
    count_exprs = (
        f"sum(coalesce(hit_count, 0L)) FILTER (WHERE run_id = {prefix}_run) AS {prefix}_count"
        for prefix in ("previous", "latest")
    )
    trend_expr = """CASE
        WHEN previous_count IS NULL THEN 'new'
        WHEN latest_count IS NULL THEN 'gone'
        WHEN latest_count > previous_count THEN 'up'
        WHEN latest_count < previous_count THEN 'down'
        ELSE 'same'
    END"""
    return (
        rows.join(last_two_runs, ["station_id", "run_id"])
        .groupBy("station_id", "report_id", "previous_run", "latest_run")
        .agg(*to_columns(*count_exprs))
        .selectExpr("*", f"{trend_expr} AS trend")
    )
