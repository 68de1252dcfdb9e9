"""Tests for data quality rules, repairs and QA reports."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from hazeline import plans
from hazeline.operators.cleaning import clean_readings
from hazeline.rules import WEATHER, Limits, Rule
from hazeline.schema import AIR_MEASURES, WEATHER_MEASURES
from hazeline.sources.tables import read_readings
from tests.compare import assert_frames_equal, to_pandas, run_reference_query, values
from tests.rows import (
    NAN,
    air,
    parse_local_time,
    read_csv_rows,
    read_json_report,
    weather,
)

# Each case is (overrides to a valid reading, expected QA flags, expected repaired values).
WEATHER_CASES = [
    ({"temp": 0, "wdir": 0, "pres": 950}, "", {}),
    ({"temp": 45, "wdir": 360, "pres": 1050}, "", {}),
    ({"temp": -0.1}, "W-BOUND-1", {"temp": None}),
    ({"temp": 45.1, "pres": 900}, "W-BOUND-3; W-BOUND-1", {"temp": None}),
    ({"temp": NAN}, "MISSING-1", {"temp": None}),
    ({"prcp": -1}, "W-NEG-1", {"prcp": None, "wspd": None}),
    ({"wdir": 361}, "W-BOUND-2", {"wdir": None}),
    ({"wspd": 0, "wdir": 0}, "", {}),
    ({"wspd": 0, "wdir": None}, "W-LOGIC-1; MISSING-1", {"wdir": 0}),
    (
        {"wspd": 0, "wdir": 400, "prcp": -1},
        "W-NEG-1; W-BOUND-2; W-LOGIC-1",
        {"prcp": None, "wspd": None, "wdir": 0},
    ),
]
AIR_CASES = [
    ("12:00", {"pm10": 20, "pm2_5": 20}, "", {}),
    ("13:00", {"pm10": 20, "pm2_5": 21}, "AQ-LOGIC-1", {"pm10": None, "pm2_5": None}),
    ("14:00", {"pm10": None}, "MISSING-1", {}),
    ("05:59", {"uv_index": 0.2}, "AQ-LOGIC-2", {"uv_index": 0}),
    ("06:00", {"uv_index": 0.2}, "", {}),
    ("18:59", {"uv_index": 0.2}, "", {}),
    ("19:00", {"uv_index": 0.2}, "AQ-LOGIC-2", {"uv_index": 0}),
    ("22:00", {"uv_index": 0.1}, "", {}),
    (
        "23:00",
        {"uv_index": 0.5, "ozone": -1},
        "AQ-NEG-1; AQ-LOGIC-2",
        dict.fromkeys(AIR_MEASURES) | {"uv_index": 0},
    ),
]


def assert_cleaned(cleaned_df, rows, cases, measures) -> None:
    expected = [
        (row["seq"], flags, *((row | repairs)[name] for name in measures))
        for row, (*_, flags, repairs) in zip(rows, cases)
    ]
    assert values(cleaned_df, "seq", "qa_flags", *measures) == expected


def test_weather_rules_and_repairs(spark, tables):
    rows = [
        weather(f"2024-05-01 {hour:02}:00", **case[0])
        for hour, case in enumerate(WEATHER_CASES)
    ]
    cleaned_df = plans.clean_weather_readings(spark, tables(weather_hourly=rows))
    assert_cleaned(cleaned_df, rows, WEATHER_CASES, WEATHER_MEASURES)


def test_air_rules_and_repairs(spark, tables):
    rows = [air(f"2024-05-01 {time}", **overrides) for time, overrides, *_ in AIR_CASES]
    assert_cleaned(
        plans.clean_air_readings(spark, tables(air_hourly=rows)),
        rows,
        AIR_CASES,
        AIR_MEASURES,
    )


def test_deduplication_keeps_first_record_even_if_incomplete(spark, tables):
    duplicates = [
        weather("2024-05-01 10:00", seq=seq, temp=temp)
        for seq, temp in ((3, 21), (1, NAN), (2, None))
    ]
    data_dir = tables(weather_hourly=duplicates, air_hourly=[])
    assert values(plans.clean_weather_readings(spark, data_dir), "seq", "temp") == [
        (1, None)
    ]
    flags = values(plans.flag_weather_readings(spark, data_dir), "seq", "qa_flags")
    assert flags == [(1, "MISSING-1"), (2, "MISSING-1; GEN-DUP-1"), (3, "GEN-DUP-1")]
    conflicts_df = plans.duplicate_conflicts(spark, data_dir)
    assert values(conflicts_df, "copies", "versions", "conflicting", "recoverable") == [
        (3, 2, "temp", 1)
    ]


def test_feed_supports_custom_rules(spark, tables):
    high_wind_rule = Rule("SITE-1", "The mast shakes.", "wspd > 30", blanks=("wdir",))
    feed = replace(WEATHER, rules=(*WEATHER.rules, high_wind_rule))
    readings_df = read_readings(
        spark, tables(weather_hourly=[weather("2024-05-01 10:00", wspd=31)]), feed
    )
    assert values(clean_readings(readings_df, feed), "qa_flags", "wspd", "wdir") == [
        ("SITE-1", 31, None)
    ]


def test_rule_summaries_are_written_per_station_dataset_and_group(
    spark, tables, output_dir
):
    rows = [weather("2024-05-01 10:00", temp=50), weather("2024-05-01 10:00")]
    plans.qa_rule_summary(spark, tables(weather_hourly=rows, air_hourly=[]), output_dir)
    reports_dir = f"{output_dir}/qa_rule_summary/reports"
    entry = read_json_report(reports_dir, 1, "qa_summary_weather_specific")["W-BOUND-1"]
    assert entry == {
        "description": "Temperature in °C is outside 0 to 45.",
        "count": 1,
        "percentage": 50,
    }
    general_counts = {
        rule_id: entry["count"]
        for rule_id, entry in read_json_report(
            reports_dir, 1, "qa_summary_weather_general"
        ).items()
    }
    assert general_counts == {
        "DTYPE-1": 0,
        "GEN-DUP-1": 1,
        "GEN-GAP-1": 8783,
        "GEN-TZ-1": 0,
        "MISSING-1": 0,
    }
    assert any(
        "°C" in path.read_text(encoding="utf-8")
        for path in Path(reports_dir).rglob("part-*")
    )


def test_dropping_incomplete_duplicate_makes_nullified_count_negative(
    spark, tables, output_dir
):
    rows = [
        weather("2024-05-01 10:00", wspd=0),
        weather("2024-05-01 10:00", temp=None),
        weather("2024-05-03 10:00"),
    ]
    plans.cleaning_impact_report(
        spark, tables(weather_hourly=rows, air_hourly=[]), output_dir
    )
    impact = read_json_report(
        f"{output_dir}/cleaning_impact_report/reports", 1, "qa_impact_report"
    )
    assert impact["cleaning_actions"] == {
        "rows_deleted_duplicates": {"weather": 1, "air_quality": 0},
        "cells_nullified_by_qa": {"weather": -1, "air_quality": 0},
        "cells_corrected_by_qa": {
            "W-LOGIC-1 (wdir=0)": 1,
            "AQ-LOGIC-2 (uv_index=0)": 0,
        },
    }
    assert impact["fill_actions"]["cells_interpolated_linear"] == {
        "weather": 6,
        "air": 0,
    }
    assert impact["final_state"] == {
        "total_rows": 3,
        "total_columns": 16,
        "remaining_nan_cells": 21,
    }


def test_custom_rules_with_unknown_measures_are_reported(
    spark, awkward_dir, output_dir
):
    plans.apply_custom_rules(spark, awkward_dir, output_dir)
    reported = sorted(
        tuple(row.values())
        for row in read_csv_rows(output_dir, "apply_custom_rules/unknown_measures")
    )
    assert reported == [
        ("damp", "measure_name", "humidity"),
        ("gust", "max_measure", "pm10"),
    ]


def test_reprocessing_retains_every_version_with_its_settings(
    spark, tables, output_dir
):
    data_dir = tables(weather_hourly=[weather("2024-05-01 10:00", temp=40, pres=960)])
    plans.reprocess_with_new_limits(spark, data_dir, output_dir)
    changes_df = plans.reprocess_with_new_limits(
        spark, data_dir, output_dir, Limits(temp=(0, 41))
    )
    assert values(changes_df, "temp_blanked", "temp_mean_old", "temp_mean_new") == [
        (0, 40, pytest.approx(40))
    ]
    job_dir = Path(output_dir, "reprocess_with_new_limits")
    versions_df = spark.read.parquet(str(job_dir / "readings"))
    assert values(versions_df, "commit", "temp", "pres") == [
        (0, None, None),
        (1, 40, 960),
    ]
    assert json.loads((job_dir / "settings/1.json").read_text(encoding="utf-8"))[
        "limits"
    ]["temp"] == [0, 41]


def test_station_report_combines_rule_hits_and_cleaning_impact(spark, awkward_dir):
    merged = to_pandas(plans.station_quality_report(spark, awkward_dir)).rename(
        columns={"report_id": "rule_id"}
    )
    assert_frames_equal(
        merged[merged.dataset.notna()],
        run_reference_query("qa_rule_summary", awkward_dir)[merged.columns],
    )
    counters = merged[merged.dataset.isna()].pivot(
        index="station_id", columns="rule_id", values="hit_count"
    )
    impact = run_reference_query("cleaning_impact_report", awkward_dir).set_index(
        "station_id"
    )
    assert counters.shape == (len(impact), 15)
    assert (
        counters["IMPACT-FILL-INTERP-AIR"].to_dict()
        == impact.air_interpolated.to_dict()
    )
    assert (
        counters["IMPACT-CLEAN-CORRECT-W-LOGIC-1 (wdir=0)"].to_dict()
        == impact.weather_corrected.to_dict()
    )
