"""End-to-end pipeline tests from raw files to exports, including interrupted and resumed runs."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from hazeline import plans
from hazeline.plans.processing.stages import MissingInput, RunSettings, StagedRun
from tests.compare import assert_frames_equal, to_pandas, run_reference_query, values
from tests.faults import Stopped
from tests.least_squares import filter_complete_days, expected_holiday_effects
from tests.rows import (
    AIR_HEADER,
    WEATHER_HEADER,
    add_file,
    read_csv_rows,
    make_download,
    read_json_report,
    write_tables,
)


@pytest.fixture(scope="module")
def small_run(spark, tmp_path_factory):
    """Return the output directory and overview of a two-station run. The invalid values are synthetic test data."""
    files = [
        make_download(
            WEATHER_HEADER,
            "2024-01-31 10:00:00,Error,0.996,5,90,1000",
            "2024-02-01 10:00:00,20,1,5,N/A,1000",
        ),
        make_download(WEATHER_HEADER, "2024-01-31 17:00:00+07:00,99,?,,90,1000"),
        make_download(
            AIR_HEADER, "2024-04-01 03:00:00,30,10,0,1,1", dataset="air_quality"
        ),
        make_download(
            AIR_HEADER,
            "2025-01-01 03:00:00,30,10,0,1,1",
            dataset="air_quality",
            station_id=2,
        ),
    ]
    base_dir = tmp_path_factory.mktemp("run")
    overview_df = plans.run_all_stages(
        spark, write_tables(base_dir, raw_files=files), str(base_dir)
    )
    return base_dir / "run_all_stages", overview_df


def test_overview_reports_output_row_counts(small_run):
    _, overview_df = small_run
    columns = (
        "station_id",
        "daily_rows",
        "weekly_rows",
        "monthly_rows",
        "report_rows",
        "rule_hits",
        "mae",
    )
    flagged = 2 + 2 + 1 + 1
    missing_hours = 8782 + 8783
    assert values(overview_df, *columns) == [
        (1, 3, 10, 4, 33, flagged + missing_hours, None),
        (2, 1, 1, 1, 23, 8784, None),
    ]


def test_non_numeric_values_are_flagged_as_dtype_not_missing(small_run):
    run_dir, _ = small_run
    daily_rows = read_csv_rows(run_dir, "processed/daily/station_id=1")
    assert [
        (row["time"], row["temperature_mean"], row["qa_flags"]) for row in daily_rows
    ] == [
        ("2024-01-31 00:00:00+07:00", "20.0", "DTYPE-1"),
        ("2024-02-01 00:00:00+07:00", "20.0", "MISSING-1"),
        ("2024-04-01 00:00:00+07:00", "", ""),
    ]
    summary = read_json_report(
        run_dir / "processed/reports", 1, "qa_summary_weather_general"
    )
    assert [
        summary[rule_id]["count"]
        for rule_id in ("DTYPE-1", "MISSING-1", "GEN-DUP-1", "GEN-TZ-1")
    ] == [2, 2, 1, 0]


def test_monthly_rollup_uses_unrounded_daily_values(small_run):
    run_dir, _ = small_run
    monthly_rows = read_csv_rows(run_dir, "processed/monthly/station_id=1")
    assert list(monthly_rows[0])[-2:] == ["qa_flags", "AQI_index_100"]
    rain_stats = [
        (row["precipitation_total"], row["rainy_days_count"]) for row in monthly_rows
    ]
    assert rain_stats == [("1.0", "0"), ("1.0", "1"), ("0.0", "0"), ("0.0", "0")]


def test_every_stage_writes_its_outputs(small_run):
    run_dir, _ = small_run
    assert len(read_csv_rows(run_dir, "report/merged/run_id=1")) == 33
    charts = {path.parent.name for path in run_dir.glob("charts/*/_SUCCESS")}
    assert charts == {
        "pm_trend",
        "day_counts",
        "heatmap",
        "wind_rose",
        "rain_trend",
        "rain_points",
    }
    assert {path.parent.name for path in run_dir.glob("analysis/*/_SUCCESS")} == {
        "series",
        "effects",
    }


def test_restart_resumes_after_last_completed_stage(spark, sample_dir, output_dir):
    with patch(
        "hazeline.plans.processing.stages.write_charts", side_effect=Stopped
    ), pytest.raises(Stopped):
        plans.run_all_stages(spark, sample_dir, output_dir)
    existing_files = set(Path(output_dir).rglob("part-*"))
    overview = to_pandas(plans.run_all_stages(spark, sample_dir, output_dir))
    assert existing_files and existing_files < set(Path(output_dir).rglob("part-*"))

    daily = run_reference_query("process_raw_files", sample_dir)
    expected = daily.value_counts("station_id").reset_index(name="daily_rows")
    expected = expected.merge(
        expected_holiday_effects(filter_complete_days(daily)), how="left"
    )
    columns = ["station_id", "daily_rows", "rain_coefficient", "mae", "holiday_effect"]
    assert_frames_equal(overview[columns], expected[columns], tolerance=1e-7)


def test_changed_settings_or_new_inputs_rerun_all_stages(spark, tables, output_dir):
    settings = RunSettings(tables(raw_files=[]))

    def count_stages_run(settings: RunSettings, **options) -> int:
        with patch.multiple(
            StagedRun,
            **dict.fromkeys(["process", "report", "chart", "analyse"], lambda _: None),
        ):
            return len(StagedRun(spark, output_dir, settings).run(**options))

    assert [
        count_stages_run(settings),
        count_stages_run(settings),
        count_stages_run(settings, resume=False),
    ] == [4, 0, 4]
    add_file(settings.input_dir, "raw_files", [make_download(WEATHER_HEADER)])
    assert [
        count_stages_run(settings),
        count_stages_run(replace(settings, year=2023)),
    ] == [4, 4]


@pytest.mark.parametrize("stage", ["process", "report", "chart", "analyse"])
def test_missing_input_error_includes_stage_and_path(spark, tmp_path, stage):
    run = StagedRun(spark, str(tmp_path), RunSettings(str(tmp_path)))
    with pytest.raises(MissingInput, match=f"Stage '{stage}' needs {tmp_path}/"):
        getattr(run, stage)()


def test_run_without_valid_input_files_returns_empty_result(spark, tables):
    assert plans.run_all_stages(
        spark, tables(raw_files=[make_download("Not found")])
    ).isEmpty()


def test_modified_input_with_same_file_size_is_reprocessed(spark, tmp_path, output_dir):
    path = tmp_path / "raw_files/1/weather/2024.csv"
    path.parent.mkdir(parents=True)
    for temp in ("21.0", "31.0"):
        path.write_text(f"{WEATHER_HEADER}\n2024-05-01 10:00:00,{temp},0,1,2,1000")
        with patch.multiple(
            StagedRun, **dict.fromkeys(["report", "chart", "analyse"], lambda _: None)
        ):
            StagedRun(spark, output_dir, RunSettings(str(tmp_path))).run()
        assert (
            read_csv_rows(output_dir, "processed/daily/station_id=1")[0][
                "temperature_mean"
            ]
            == temp
        )
