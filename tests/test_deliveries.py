"""Tests for standalone stages on file inputs and for year-partitioned outputs. The malformed files are synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from hazeline import plans
from hazeline.folders import MissingInput
from hazeline.schema import DAILY_MEASURES
from hazeline.sources.exports import ROLLUP_FILES
from hazeline.sources.files import read_files
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_frames_equal, to_pandas, run_reference_query, values
from tests.rows import (
    HOUR,
    air,
    parse_local_time,
    read_csv_rows,
    read_json_report,
    weather,
)


def write_delivery_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_reads_all_files_across_listing_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hazeline.sources.files.SLICE_ENTRIES", 2)
    files = {
        "1/a b+c%20.txt": "é",
        "2/[x]": "",
        "3/deep/er": "3",
        "{4}": "4",
        "5/ü": "5",
    }
    files_df = read_files(
        spark, write_delivery_files(tmp_path, files | {"_SUCCESS": ""})
    )
    assert dict(values(files_df, "path", "text")) == {
        f"file:{tmp_path}/{name}": text for name, text in files.items()
    }
    assert values(files_df, "file_id") == [1, 2, 3, 4, 5]


def test_distributed_listing_of_mounted_directory_matches_spark_listing(
    spark, tmp_path, monkeypatch
):
    files = {f"{i % 3}/run={i % 5}/{i}.json": "é" * (i % 4) for i in range(30)}
    input_dir = write_delivery_files(
        tmp_path,
        files
        | {"top": "1", "_a=1/x": "2", "0/_a=1/x": "3", "0/_log/x": "4", "1/.x": "5"},
    )
    with monkeypatch.context() as patch:
        patch.setattr("hazeline.sources.files.mounted_path", lambda *_: None)
        expected_df = read_files(spark, input_dir)
    monkeypatch.setattr(
        "hazeline.sources.files.entries",
        lambda *_: pytest.fail("One process lists the folder"),
    )
    assert expected_df.count() == 32
    assert_frames_equal(read_files(spark, input_dir), expected_df)


def test_audits_every_raw_file(spark, tmp_path):
    write_delivery_files(
        tmp_path / "raw_files/1/weather",
        {"X.CSV": "time,temp,prcp,wspd,wdir,pres", "none.csv": "", "page.html": "<p>"},
    )
    assert values(plans.raw_file_audit(spark, str(tmp_path)), "status") == [
        "bad_header",
        "empty",
        "no_rows",
    ]


def test_merges_report_files_and_lists_skipped_files(spark, tmp_path, output_dir):
    files = {
        "qa_summary_weather_general.json": '{"B": {"count": 2}, "A": {"count": 1}}',
        "8/qa_impact_report.json": "{}",
        "qa_summary_cut.json": '{"A": ',
        "qa_summary_lost.json": "",
        "notes.json": "{}",
    }
    merged_df = plans.merge_delivered_reports(
        spark,
        write_delivery_files(tmp_path / "reports", files),
        output_dir,
        station_id=5,
    )
    assert values(merged_df.groupBy("station_id").count(), "station_id", "count") == [
        (5, 2),
        (8, 13),
    ]
    assert [
        row["id"]
        for row in read_csv_rows(output_dir, "merge_delivered_reports/merged/run_id=5")
    ] == ["A", "B"]
    reasons = {
        row["reason"]
        for row in read_csv_rows(output_dir, "merge_delivered_reports/skipped")
    }
    assert reasons == {"malformed", "empty", "unknown_name"}


def test_charts_and_analysis_from_daily_csv_files_match_archive(
    spark, awkward_dir, tmp_path, output_dir
):
    days = run_reference_query("archive_days", awkward_dir)
    timestamped_days = days.assign(time=days.obs_date.astype(str) + " 00:00:00-11:00")
    files = {
        f"station_id={station_id}/days.csv": group.to_csv(index=False)
        for station_id, group in timestamped_days.groupby("station_id")
    }
    lines = [
        ",".join(["time", *DAILY_MEASURES]),
        "soon" + "," * 14,
        "2024-01-01,warm" + "," * 13,
        "2024-01-01",
    ]
    input_dir = write_delivery_files(
        tmp_path / "daily",
        files
        | {"77.csv": "\r\n".join(lines), "78/page.csv": "Not found", "79.csv": ""},
    )
    assert_frames_equal(
        plans.chart_delivered_days(spark, input_dir, output_dir),
        run_reference_query("chart_datasets", awkward_dir),
    )
    effects_df = plans.analyse_delivered_days(spark, input_dir, output_dir)
    assert_frames_equal(
        effects_df, plans.holiday_effect_analysis(spark, awkward_dir), tolerance=1e-7
    )
    skipped = {
        (row["station_id"], row["reason"])
        for row in read_csv_rows(output_dir, "chart_delivered_days/skipped")
    }
    bad_lines = {
        ("77", reason) for reason in ("bad_time", "not_a_number", "wrong_width")
    }
    assert skipped == bad_lines | {("78", "missing_column"), ("79", "empty")}


@pytest.mark.parametrize(
    "job",
    [
        plans.merge_delivered_reports,
        plans.chart_delivered_days,
        plans.analyse_delivered_days,
    ],
)
def test_missing_input_error_includes_directory_name(spark, tmp_path, job):
    with pytest.raises(MissingInput, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"))


def test_years_are_independent_and_rerun_overwrites_only_selected_partitions(
    spark, tables, output_dir
):
    readings = [
        air(time, pm2_5=value)
        for time, value in (("2023-12-29 00:00", 40), ("2023-12-31 23:00", 80))
    ]
    data_dir = tables(
        air_hourly=[*readings, air("2024-01-01 00:00", pm2_5=None)], weather_hourly=[]
    )
    first_run_df = plans.publish_yearly_outputs(spark, data_dir, output_dir)
    expected_2023 = (1, 2023, 3, 1, 1, 8758, 7, 2, 60)
    assert values(first_run_df, *first_run_df.columns) == [
        expected_2023,
        (1, 2024, 1, 1, 1, 8783, 0, 0, None),
    ]

    data_dir = tables(
        air_hourly=[], weather_hourly=[weather("2024-03-01 00:30", station_id=2)]
    )
    second_run_df = plans.publish_yearly_outputs(
        spark, data_dir, output_dir, years=[2024]
    )
    assert values(second_run_df, *second_run_df.columns) == [
        expected_2023,
        (2, 2024, 1, 1, 1, 8784, 0, 0, None),
    ]
    job_dir = Path(output_dir, "publish_yearly_outputs")
    assert not (job_dir / "year=2024/daily/station_id=1").exists()
    assert read_csv_rows(job_dir, "year=2023/weekly/station_id=1")[0][
        "time"
    ].startswith("2023-12-31")
    assert (
        read_json_report(job_dir / "year=2023/reports", 1, "qa_impact_report")[
            "final_state"
        ]["total_rows"]
        == 3
    )


def test_catalogue_matches_single_year_reference_results(spark, tables):
    feeds = {
        name: generate_edge_case_tables()[name]
        for name in ("weather_hourly", "air_hourly")
    }
    catalogue = to_pandas(plans.publish_yearly_outputs(spark, tables(**feeds)))
    assert catalogue.obs_year.nunique() > 1
    for year, actual in catalogue.groupby("obs_year"):
        start, end = (
            parse_local_time(f"{boundary_year}-01-01 00:00")
            for boundary_year in (year, year + 1)
        )
        year_dir = tables(
            **{
                name: [row for row in rows if start <= row["obs_time"] < end]
                for name, rows in feeds.items()
            }
        )
        rollups = {
            grain: run_reference_query(f"build_{grain}_table", year_dir).groupby(
                "station_id"
            )
            for grain in ROLLUP_FILES
        }
        cells = run_reference_query("hourly_cells", year_dir)
        hour_aligned_times = cells.obs_time.where(
            cells.obs_time == cells.obs_time.dt.floor("h")
        )
        gaps = (end - start) // HOUR - hour_aligned_times.groupby(
            [cells.station_id, cells.dataset]
        ).nunique()
        impact = run_reference_query("cleaning_impact_report", year_dir).set_index(
            "station_id"
        )
        expected = {
            f"{grain}_rows": periods.size() for grain, periods in rollups.items()
        } | {
            "gap_hours": gaps.groupby("station_id").sum(),
            "filled_cells": (
                impact.weather_interpolated + impact.air_interpolated
            ).astype(int),
            "polluted_days": rollups["monthly"].polluted_days_count.sum().astype(int),
            "pm2_5_baseline": rollups["monthly"].pm2_5_mean.mean(),
        }
        assert_frames_equal(
            actual.drop(columns="obs_year"), pd.DataFrame(expected).reset_index()
        )


def test_empty_input_publishes_no_years(spark, tables):
    assert plans.publish_yearly_outputs(
        spark, tables(air_hourly=[], weather_hourly=[])
    ).isEmpty()
