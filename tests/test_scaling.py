"""Scalability tests for large and skewed data, using query plans and small skewed tables."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Lock
from types import SimpleNamespace

import pytest

from hazeline import plans
from hazeline.folders import (
    CHECKPOINT_DIR_KEY,
    checkpointed,
    resolve_job_dir,
    get_shared_dir,
)
from hazeline.frames import union_all
from hazeline.operators.audit import audit_by_day
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.components import connected_components
from hazeline.operators.custom_rules import clean_with_rules
from hazeline.operators.repeats import deduplicate, mark_duplicates
from hazeline.operators.rollups import (
    compute_daily_statistics,
    merge_days,
    monthly_table,
    weekly_table,
)
from hazeline.rules import FEEDS, WEATHER, Feed
from hazeline.schema import TABLE_SCHEMAS
from hazeline.sources.commits import KeyedTable
from hazeline.sources.exports import write_partitioned_csv
from hazeline.sources.tables import read_readings
from hazeline.streaming.feeds import _pair_feed_readings
from hazeline.streaming.history import ReadingHistory
from tests.compare import values
from tests.rows import parse_local_time, read_csv_rows


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning columns of each shuffle in the plan, last shuffle first."""
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange \w+\((.+), \d+\)", explain_plan(df))
    ]


def spy_on_checkpoints(monkeypatch, module: str) -> list[list[str]]:
    """Return a list that records the `get_shuffle_keys` result for each DataFrame the module checkpoints."""
    recorded_keys, stdout_lock = [], Lock()

    def checkpoint_spy(df):
        with stdout_lock:
            recorded_keys.append(get_shuffle_keys(df))
        return checkpointed(df)

    monkeypatch.setattr(f"{module}.checkpointed", checkpoint_spy)
    return recorded_keys


def make_unique_readings(spark, feed: Feed = WEATHER):
    """Build ten days of hourly readings for twenty stations, with no duplicates."""
    return spark.range(4800).selectExpr(
        "id AS seq",
        "id % 20 AS station_id",
        f"timestamp_seconds({int(parse_local_time('2024-05-01 00:00').timestamp())} + id DIV 20 * 3600) AS obs_time",
        "obs_time AS received_at",
        *(f"double(id % 7) AS {name}" for name in feed.measures),
    )


@pytest.fixture
def single_dir(spark, tmp_path) -> str:
    for feed in FEEDS:
        make_unique_readings(spark, feed).write.parquet(
            str(tmp_path / f"{feed.table}.parquet")
        )
    return str(tmp_path)


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_cleaning_one_measure_prunes_other_measure_columns(spark, awkward_dir):
    plan = explain_plan(plans.temperature_spikes(spark, awkward_dir), "formatted")
    assert (
        "ReadSchema: struct<seq:bigint,station_id:bigint,obs_time:timestamp,temp:double>"
        in plan
    )


def test_duplicates_are_partially_aggregated_before_first_shuffle(spark, awkward_dir):
    plan = explain_plan(plans.daily_air_stats(spark, awkward_dir))
    assert "partial_min_by" in plan[plan.rindex("Exchange") :]


def test_mark_duplicates_splits_skewed_key_across_tasks(spark):
    readings = spark.range(120_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS seq",
        "1L AS station_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id DIV 3)) AS obs_time",
    )
    small_cluster_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, small_cluster_conf):
        marked = (
            mark_duplicates(readings)
            .selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
            .to_pandas()
        )
    assert marked.task.value_counts().max() < len(marked) / 10
    assert (marked.kept_seq == marked.groupby("obs_time").seq.transform("min")).all()


def test_skewed_partition_is_written_as_multiple_sorted_files(spark, tmp_path):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, id % 20) AS request_id", "-id AS number"
    )
    write_partitioned_csv(
        df, str(tmp_path / "files"), "request_id", ["number"], ["number"]
    )
    assert len(list(tmp_path.glob("files/request_id=7/*"))) >= 3
    assert len(list(tmp_path.glob("files/*/*"))) < 20 + 8
    written = [
        int(row["number"]) for row in read_csv_rows(tmp_path, "files/request_id=7")
    ]
    assert written == values(df.where("request_id = 7"), "number")


def test_batch_reads_only_affected_date_partitions(spark, tmp_path):
    def make_readings(*times: str):
        rows = [(1, parse_local_time(time), 20.0) for time in times]
        return spark.createDataFrame(
            rows, "station_id BIGINT, obs_time TIMESTAMP, temp DOUBLE"
        )

    history = ReadingHistory(spark, str(tmp_path / "clean"), "temp DOUBLE")
    history.append(
        make_readings("2024-04-30 23:00", "2024-05-01 00:00", "2024-05-02 00:00"), 0
    )
    prior_readings = history.around(make_readings("2024-05-01 09:00"), 1)
    assert prior_readings.count() == 1
    assert {Path(path).parent.name for path in prior_readings.inputFiles()} == {
        "part=2024-05-01"
    }


def test_reading_keys_are_never_broadcast(spark, tmp_path):
    readings = spark.range(9).selectExpr(
        "id AS seq", "id AS station_id", "timestamp_seconds(id) AS obs_time"
    )
    history = ReadingHistory(spark, str(tmp_path / "clean"), "seq BIGINT")
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), readings.schema.toDDL(), ["station_id"]
    )
    history.append(readings, 0)
    table.upsert(readings, 0)
    for df in (
        history.unseen(readings, 1),
        history.whole_days(readings, 1),
        table.matching(readings),
    ):
        assert "SortMergeJoin" in explain_plan(df) and "Broadcast" not in explain_plan(
            df
        )


def test_compaction_limits_directories_read_as_commits_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "fan_in", 3)
    table = KeyedTable(
        spark, str(tmp_path / "counts [new]"), "id BIGINT, version INT", ["id"]
    )
    dir_counts = []
    for commit in range(10):
        new_df = spark.range(commit, commit + 4).selectExpr(
            "id", f"if(id % 2 = 0, {commit}, 0) AS version"
        )
        table.revise(table.read(), new_df, table.next_commit())
        assert values(table.read(), "id", "version") == values(new_df, "id", "version")
        dir_counts.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]


@pytest.mark.parametrize("rollup", [lambda daily: daily, weekly_table, monthly_table])
def test_rollup_shuffles_daily_stats_only_once(spark, awkward_dir, rollup):
    daily_dfs = (
        compute_daily_statistics(
            clean_readings(read_readings(spark, awkward_dir, feed), feed), feed
        )
        for feed in FEEDS
    )
    assert explain_plan(rollup(merge_days(*daily_dfs))).count("Exchange") == 5


def test_parsing_reports_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    plans.flatten_rule_summaries(spark, awkward_dir).collect()
    assert spark.conf.getAll == original_conf


def test_connected_components_are_merged_across_partitions(spark):
    edges = (
        spark.range(3000)
        .selectExpr("id AS source", "id + 1 AS target")
        .where("source != 999")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert values(
            connected_components(edges).groupBy("component").count(), "count"
        ) == [1000, 2001]


def test_output_defaults_to_unique_subdirectory_of_shared_dir(spark):
    job_dirs = {resolve_job_dir(spark, None, "job") for _ in range(2)}
    assert len(job_dirs) == 2 and all(
        job_dir.startswith(get_shared_dir(spark)) for job_dir in job_dirs
    )


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_deduplicate_preaggregates_skewed_key_and_preserves_aggregates(spark):
    readings = spark.range(90_000).selectExpr(
        "id AS seq",
        "id % 3 AS station_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS obs_time",
        "id + 5 AS value",
    )
    deduplicated = deduplicate(
        readings, tallies=["count(*) AS copies", "max(seq) AS `last seq`"]
    )
    assert get_shuffle_keys(deduplicated) == [
        "station_id, local_day",
        "station_id, obs_time, local_day",
    ]
    assert values(
        deduplicated.where("copies > 1"), "seq", "value", "copies", "last seq"
    ) == [(0, 5, 30_000, 89_997)]
    assert deduplicated.where("copies = 1 AND `last seq` = seq").count() == 60_000


def test_audit_does_not_aggregate_unique_readings_before_shuffle(spark):
    plan = explain_plan(audit_by_day(make_unique_readings(spark), WEATHER))
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_filtering_by_day_adds_no_shuffle_of_readings(spark):
    affected_days = spark.range(2).selectExpr(
        "id AS station_id", "date_add(DATE '2024-05-03', int(id)) AS obs_date"
    )
    daily_stats = compute_daily_statistics(
        clean_readings(make_unique_readings(spark), WEATHER, days=affected_days),
        WEATHER,
    )
    assert get_shuffle_keys(daily_stats) == ["station_id, local_day"] * 2
    assert values(daily_stats, "station_id", "readings") == [(0, 24), (1, 24)]


def test_reprocessing_writes_files_of_bounded_size(
    spark, single_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("hazeline.operators.repeats.TASK_READINGS", 200)
    plans.reprocess_with_new_limits(spark, single_dir, output_dir)
    stored = spark.read.parquet(f"{output_dir}/reprocess_with_new_limits/readings")
    rows_per_file = values(stored.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == 4800 and max(rows_per_file) < 600
    assert "local_day" not in stored.columns


def test_cleaning_partition_count_scales_with_input_size(
    spark, single_dir, monkeypatch
):
    monkeypatch.setattr("hazeline.operators.repeats.TASK_READINGS", 200)
    partition_ids = plans.clean_weather_readings(spark, single_dir).selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_partition = values(partition_ids.groupBy("task").count(), "count")
    assert sum(rows_per_partition) == 4800 and max(rows_per_partition) < 600


def test_daily_rollup_reuses_partitioning_from_cleaning(spark, single_dir):
    assert get_shuffle_keys(plans.daily_weather_stats(spark, single_dir)) == [
        "station_id",
        "station_id, local_day",
    ]


def test_both_feeds_are_cleaned_and_paired_in_one_shuffle(spark):
    feed_dfs = (
        make_unique_readings(spark, feed).selectExpr(
            "*", f"'{feed.dataset}' AS dataset"
        )
        for feed in FEEDS
    )
    paired = _pair_feed_readings(union_all(feed_dfs))
    assert get_shuffle_keys(paired) == ["station_id, local_day"]
    assert (
        paired.where("weather_seq = air_quality_seq AND temp = ozone").count() == 4800
    )


def test_custom_rules_add_no_shuffle_of_readings(spark):
    rule = ("WARM", "temp", None, 5.0, None, None, None, "blank")
    rules = spark.createDataFrame([rule], TABLE_SCHEMAS["custom_rules"])
    cleaned = clean_with_rules(make_unique_readings(spark), rules, WEATHER)
    assert get_shuffle_keys(compute_daily_statistics(cleaned, WEATHER)) == [
        "station_id, local_day"
    ]
    assert (
        cleaned.where("temp IS NULL AND custom_flags = array('WARM')").count()
        == 4800 // 7
    )


def test_publish_yearly_outputs_shuffles_each_feed_once(spark, single_dir, monkeypatch):
    recorded_keys = spy_on_checkpoints(monkeypatch, "hazeline.plans.processing.files")
    assert (
        values(plans.publish_yearly_outputs(spark, single_dir), "daily_rows")
        == [10] * 20
    )
    assert recorded_keys[:2] == [["station_id, local_day"]] * 2


def test_cleaning_impact_report_shuffles_each_feed_once(spark, single_dir, monkeypatch):
    recorded_keys = spy_on_checkpoints(monkeypatch, "hazeline.plans.quality.audit")
    assert (
        values(
            plans.cleaning_impact_report(spark, single_dir), "weather_rows", "air_rows"
        )
        == [(240, 240)] * 20
    )
    assert recorded_keys[:2] == [["station_id, local_day"]] * 2
