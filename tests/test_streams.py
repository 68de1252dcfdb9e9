"""Test that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazeline import streaming
from hazeline.sources.commits import AppendTable
from hazeline.streaming.runtime import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.faults import stopping_at_commit
from tests.rows import (
    DAY,
    HOUR,
    WEATHER_HEADER,
    add_file,
    air,
    parse_local_time,
    make_download,
    weather,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Maps each streaming job to the last table it writes in a micro-batch.
STREAM_OUTPUTS = {
    "stream_raw_files": "ledger",
    "stream_clean_weather": "clean",
    "stream_weather_air_pairs": "pairs",
    "stream_rule_counts": "counts",
    "stream_outages": "outages",
    "stream_latest_conditions": "conditions",
    "stream_daily_air": "daily",
    "stream_pm_alerts": "alerts",
    "stream_rain_events": "events",
}


def split_into_files(
    data_dir: Path, table: str, rows: list[dict], num_files: int
) -> None:
    """Distribute rows round-robin across files so that every batch overlaps the others in event time."""
    for file_index in range(num_files):
        file_rows = [
            row | {"seq": file_index * len(rows) + i}
            for i, row in enumerate(rows[file_index::num_files])
        ]
        add_file(data_dir, table, file_rows)


@pytest.fixture(scope="module")
def pieces_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("pieces")
    tables = generate_edge_case_tables()
    for table, num_files in (
        ("weather_hourly", 3),
        ("air_hourly", 4),
        ("raw_files", 3),
    ):
        split_into_files(data_dir, table, tables[table], num_files)
    return str(data_dir)


@pytest.mark.parametrize("name", STREAM_OUTPUTS)
def test_small_batches_and_mid_batch_failures_do_not_change_results(
    spark, pieces_dir, output_dir, name, monkeypatch
):
    monkeypatch.setattr(AppendTable, "fan_in", 2)
    job = getattr(streaming, name)
    for batch_id, commit_finished in ((1, True), (2, False)):
        injected_failure = stopping_at_commit(
            STREAM_OUTPUTS[name], batch_id, commit_finished
        )
        with injected_failure, pytest.raises(
            StreamingQueryException, match=f"Stopped in commit {batch_id}"
        ):
            job(spark, pieces_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_frames_equal(
        job(spark, pieces_dir, output_dir, ONE_FILE_PER_BATCH),
        run_reference_query(name, pieces_dir),
    )


def run_after_each_file(spark, data_dir: Path, job, table: str, *batches: list[dict]):
    for rows in batches:
        add_file(data_dir, table, rows)
        yield job(spark, str(data_dir), str(data_dir / "output"))


def test_late_readings_split_then_retract_outage(spark, tmp_path):
    batches = (
        [weather(f"2024-05-01 {hour:02}:00") for hour in hours]
        for hours in ([0, 12], [5], [3, 8, 11])
    )
    results = run_after_each_file(
        spark, tmp_path, streaming.stream_outages, "weather_hourly", *batches
    )
    assert [values(outages, "silent_hours") for outages in results] == [
        [12],
        [5, 7],
        [],
    ]


def test_late_reading_merges_rain_events_but_duplicate_does_not(spark, tmp_path):
    batches = (
        [
            weather("2024-05-01 22:00", prcp=1),
            weather("2024-05-02 00:00"),
            weather("2024-05-02 03:00", prcp=2),
        ],
        [weather("2024-05-02 00:00", prcp=9)],
        [weather("2024-05-02 01:00", prcp=4)],
    )
    results = run_after_each_file(
        spark, tmp_path, streaming.stream_rain_events, "weather_hourly", *batches
    )
    assert [values(events, "rain_total") for events in results] == [[1, 2], [1, 2], [7]]


def test_late_low_pm_reading_retracts_alerts_whose_windows_contain_it(spark, tmp_path):
    high_pm_readings = [
        air(parse_local_time("2024-05-01 06:00") + hour * HOUR, pm2_5=51)
        for hour in range(18)
    ]
    batches = high_pm_readings, [air("2024-05-02 01:30", pm2_5=0)]
    results = run_after_each_file(
        spark, tmp_path, streaming.stream_pm_alerts, "air_hourly", *batches
    )
    assert [alerts.count() for alerts in results] == [7, 2]


def test_latest_conditions_ignore_valid_duplicate_of_invalid_reading(spark, tmp_path):
    add_file(tmp_path, "air_hourly", [])
    batches = (
        [weather("2024-05-01 10:00", temp=20), weather("2024-05-01 11:00", temp=99)],
        [weather("2024-05-01 11:00", temp=21), weather("2024-05-01 09:00", temp=22)],
    )
    results = run_after_each_file(
        spark, tmp_path, streaming.stream_latest_conditions, "weather_hourly", *batches
    )
    assert [values(conditions, "temp") for conditions in results] == [[20], [20]]


def test_readings_too_late_to_pair_are_quarantined(spark, tables, output_dir):
    obs_time = parse_local_time("2024-05-01 10:00")
    data_dir = tables(
        weather_hourly=[weather(obs_time, received_at=obs_time + 4 * DAY)],
        air_hourly=[air(obs_time)],
    )
    assert streaming.stream_weather_air_pairs(spark, data_dir, output_dir).isEmpty()
    assert values(
        spark.read.parquet(f"{output_dir}/stream_weather_air_pairs/too_late"), "dataset"
    ) == ["weather"]


def test_stream_fails_fast_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="weather_hourly"):
        streaming.stream_outages(spark, str(tmp_path))


def test_files_added_between_runs_are_ingested_once_and_invalid_input_is_quarantined(
    spark, tmp_path
):
    # The unparseable timestamp is synthetic test data.
    lines = (WEATHER_HEADER, "2024-05-01 10:00:00,20,0,1,2,1000", "soon,20,0,1,2,1000")
    batches = (
        [make_download(*lines)],
        [make_download(*lines), make_download(csv_text=None)],
        [],
    )
    ledgers = run_after_each_file(
        spark, tmp_path, streaming.stream_raw_files, "raw_files", *batches
    )
    counts = [
        values(ledger, "file_count", "line_count", "reading_count")
        for ledger in ledgers
    ]
    assert counts == [[(1, 1, 1)], [(2, 2, 1)], [(2, 2, 1)]]
    rejected = spark.read.parquet(str(tmp_path / "output/stream_raw_files/rejected"))
    assert values(rejected, "reason") == ["bad_time", "bad_time", "empty"]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    add_file(tmp_path, "weather_hourly", [weather("2024-05-01 10:00")])
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            streaming.stream_clean_weather,
            spark,
            str(tmp_path),
            None,
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(tmp_path, "weather_hourly", [weather("2024-05-01 11:00")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().count() == 2


def test_stream_fails_when_output_exists_without_checkpoint(
    spark, awkward_dir, output_dir
):
    Path(output_dir, "stream_outages/outages/commit=0").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streaming.stream_outages(spark, awkward_dir, output_dir)


def test_stream_fails_when_original_reading_arrives_after_its_duplicate(
    spark, tmp_path
):
    for seq in (2, 1):
        add_file(tmp_path, "weather_hourly", [weather("2024-05-01 10:00", seq=seq)])
    assert values(streaming.stream_clean_weather(spark, str(tmp_path)), "seq") == [1]
    with pytest.raises(
        StreamingQueryException, match="reading 1 came after its repeat 2"
    ):
        streaming.stream_clean_weather(spark, str(tmp_path), None, ONE_FILE_PER_BATCH)
