"""Tests for parsing and merging stored JSON reports. The malformed documents are synthetic test data."""

from pathlib import Path

from hazeline import plans
from tests.compare import values
from tests.rows import read_csv_rows, report

SUMMARY_FILENAME = "qa_summary_weather_general.json"
IMPACT_FILENAME = "qa_impact_report.json"


def test_duplicate_json_keys_keep_last_value(spark, tables):
    files = [
        report(
            SUMMARY_FILENAME,
            '{"A": 5, "B": {"count": 1, "count": 2}, "A": {"count": 3}}',
        ),
        report(
            IMPACT_FILENAME,
            '{"final_state": {"total_rows": 1}, "final_state": {"total_rows": 8, "total_rows": 9}}',
        ),
    ]
    merged_df = plans.consolidate_qa_reports(spark, tables(report_files=files)).filter(
        "hit_count > 0"
    )
    assert values(merged_df, "report_id", "hit_count") == [
        ("A", 3),
        ("B", 2),
        ("IMPACT-FINAL-ROWS", 9),
    ]


def test_invalid_json_is_skipped_as_malformed(spark, tables):
    payloads = [
        "{} {}",
        "{}]",
        "{},{}",
        '{},"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '"open',
        "[{}",
    ]
    skipped_df = plans.skipped_report_files(
        spark,
        tables(report_files=[report(IMPACT_FILENAME, payload) for payload in payloads]),
    )
    assert values(skipped_df, "reason") == ["malformed"] * len(payloads)


def test_missing_fields_use_defaults_and_type_mismatches_are_null(spark, tables):
    entries = {
        "absent": {},
        "mistyped": {"description": 5, "count": "5", "percentage": "1"},
        "real": {"count": 5.0},
    }
    actual_df = plans.flatten_rule_summaries(
        spark, tables(report_files=[report(SUMMARY_FILENAME, entries)])
    )
    expected = [
        ("absent", "N/A", 0, 0),
        ("mistyped", None, None, None),
        ("real", "N/A", None, 0),
    ]
    assert (
        values(actual_df, "report_id", "description", "hit_count", "percentage")
        == expected
    )


def test_string_encoded_object_is_skipped_as_wrong_shape(spark, tables):
    skipped_df = plans.skipped_report_files(
        spark, tables(report_files=[report(SUMMARY_FILENAME, {"A": '{"count": 1}'})])
    )
    assert values(skipped_df, "reason") == ["wrong_shape"]


def test_exports_sorted_report_per_run_and_lists_skipped_files(
    spark, tables, output_dir
):
    description = ' Nhiệt độ, "high"\nagain '
    files = [
        report(
            SUMMARY_FILENAME,
            {"W-2": {"description": description, "count": 2}, "A-1": {}},
        ),
        report(
            IMPACT_FILENAME, {"fill_actions": {"cells_interpolated_linear": {"air": 7}}}
        ),
        report("notes.json", {}, run_id=2),
    ]
    plans.consolidate_qa_reports(spark, tables(report_files=files), output_dir)
    job_dir = Path(output_dir, "consolidate_qa_reports")
    assert [path.name for path in job_dir.glob("merged/run_id=*")] == ["run_id=1"]
    rows = {row["id"]: row for row in read_csv_rows(job_dir, "merged/run_id=1")}
    assert list(rows) == sorted(rows) and len(rows) == 15
    assert (rows["W-2"]["description"], rows["W-2"]["dataset"]) == (
        description,
        "weather",
    )
    assert (
        rows["IMPACT-FILL-INTERP-AIR"]["count"],
        rows["IMPACT-FILL-INTERP-AIR"]["percentage"],
    ) == ("7", "")
    assert [row["reason"] for row in read_csv_rows(job_dir, "skipped")] == [
        "unknown_name"
    ]
