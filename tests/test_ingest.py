"""Tests for raw file and API response ingestion, archive extracts and store upserts."""

import os
from datetime import date
from pathlib import Path

import pytest

from hazeline import plans
from hazeline.plans.ingest.store import open_air_store, upsert_responses
from hazeline.sources.tables import read_table
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.faults import Stopped, stopping_at_commit
from tests.rows import (
    NAN,
    WEATHER_HEADER,
    add_file,
    air,
    parse_local_time,
    read_csv_rows,
    make_download,
    make_response,
    weather,
)


def test_load_records_line_numbers_and_rejection_reasons(spark, tables, output_dir):
    # The malformed lines and files are synthetic test data.
    lines = [
        "",
        "2024-01-01 17:00:00, 21.5 ,N/A",
        "2024-01-01 18:00:00,1,2,3,4,5,6",
        WEATHER_HEADER,
    ]
    files = [
        make_download(WEATHER_HEADER, *lines, file_id=1),
        make_download(WEATHER_HEADER.upper(), file_id=2),
    ]
    loaded_df = plans.load_raw_files(spark, tables(raw_files=files), output_dir)
    columns = ("line_no", "local_date", "local_hour", "temp", "prcp", "pres")
    assert values(loaded_df, *columns) == [(3, date(2024, 1, 2), 0, 21.5, None, None)]
    rejected_df = spark.read.parquet(
        f"{output_dir}/load_raw_files/loaded/table=rejected"
    )
    expected = [(1, 4, "long_line"), (1, 5, "bad_time"), (2, None, "no_time_column")]
    assert values(rejected_df, "file_id", "line_no", "reason") == expected


def test_loads_csv_directory_and_keeps_duplicate_from_oldest_file(spark, tmp_path):
    raw_dir = tmp_path / "raw_files/12/weather"
    raw_dir.mkdir(parents=True)
    for name, temp, mtime in (
        ("a.csv", 30, 1_800_000_001),
        ("b.csv", 20, 1_800_000_000),
    ):
        (raw_dir / name).write_text(
            f"\N{BYTE ORDER MARK}{WEATHER_HEADER}\r\n2024-05-01 10:00:00Z,{temp},0,1,2,1000\r\n"
        )
        os.utime(raw_dir / name, (mtime, mtime))
    daily_df = plans.process_raw_files(spark, str(tmp_path))
    assert values(daily_df, "station_id", "temperature_mean") == [(12, 20)]


def test_extracts_are_sorted_by_time_and_overwritten_on_rerun(
    spark, tables, output_dir
):
    readings = [
        weather("2024-05-02 00:00"),
        weather("2024-05-01 23:59", temp=NAN),
        weather("2024-05-01 00:00"),
    ]
    request = {
        "station_id": 1,
        "start_date": date.min,
        "end_date": date(2024, 5, 1),
        "wanted": ["temp", "PRES"],
    }
    for request_id in (1, 2):
        data_dir = tables(
            weather_hourly=readings,
            extract_requests=[request | {"request_id": request_id}],
        )
        plans.extract_weather_archive(spark, data_dir, output_dir)
    (path,) = Path(output_dir, "extract_weather_archive/extracts").glob("*/*")
    assert path.parent.name == "request_id=2"
    expected = [
        WEATHER_HEADER,
        "2024-05-01 00:00:00+07:00,25.0,,,,",
        "2024-05-01 23:59:00+07:00,,,,,",
    ]
    assert path.read_text().splitlines() == expected


def test_overlapping_responses_are_exported_newest_first(spark, tables, output_dir):
    responses = [
        make_response("2024-05-01 00:00", [1, 2], response_id=5),
        make_response(
            "2024-05-01 01:00",
            [3],
            response_id=4,
            fetched_at=parse_local_time("2025-02-01 00:00"),
        ),
        make_response("2024-05-01 00:00", [1], response_id=6, ozone=[1, 2]),
    ]
    plans.expand_air_responses(spark, tables(air_responses=responses), output_dir)
    rows = read_csv_rows(output_dir, "expand_air_responses/readings/station_id=1")
    assert [(row["time"][11:16], row["pm10"]) for row in rows] == [
        ("00:00", "1.0"),
        ("01:00", "3.0"),
        ("01:00", "2.0"),
    ]
    invalid_df = spark.read.parquet(f"{output_dir}/expand_air_responses/invalid")
    assert values(invalid_df, "response_id", "reason") == [(6, "wrong_list_length")]


@pytest.mark.parametrize("name", ["merge_files_into_store", "upsert_air_responses"])
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, output_dir, name
):
    job = getattr(plans, name)
    with stopping_at_commit("store", 1), pytest.raises(Stopped):
        job(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_frames_equal(
            job(spark, awkward_dir, output_dir), run_reference_query(name, awkward_dir)
        )


def test_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    responses_df = read_table(spark, awkward_dir, "air_responses")
    batches = [
        responses_df.filter(f"response_id % 2 = {remainder}") for remainder in (0, 1)
    ]
    stores = [
        open_air_store(spark, str(tmp_path / name))
        for name in ("forwards", "backwards")
    ]
    for store, ordered_batches in zip(stores, (batches, batches[::-1])):
        for batch_df in ordered_batches:
            upsert_responses(store, batch_df)
    assert_frames_equal(*(store.read() for store in stores))


def test_rerun_ingests_new_hourly_readings_into_both_stores(spark, tables, output_dir):
    first_hour, second_hour, third_hour = (
        f"2024-05-01 0{hour}:00" for hour in range(3)
    )
    data_dir = tables(
        weather_hourly=[weather(first_hour)],
        air_hourly=[air(first_hour)],
        raw_files=[],
        air_responses=[make_response(second_hour, [1])],
    )
    jobs = (plans.merge_files_into_store, plans.upsert_air_responses)
    assert [job(spark, data_dir, output_dir).count() for job in jobs] == [1, 2]
    add_file(
        data_dir, "weather_hourly", [weather(second_hour), weather(first_hour, temp=1)]
    )
    add_file(data_dir, "air_hourly", [air(second_hour), air(third_hour)])
    for job in jobs:
        assert_frames_equal(
            job(spark, data_dir, output_dir),
            run_reference_query(job.__name__, data_dir),
        )
