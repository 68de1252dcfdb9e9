"""Tests for daily, weekly and monthly rollups: gap filling, period labels, exports and incremental refresh."""

from contextlib import suppress
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline import plans
from hazeline.operators.gaps import interpolate
from hazeline.operators.quantiles import compute_exact_quantiles
from hazeline.plans.rollups.refresh import IncrementalDailyTable
from hazeline.sources.exports import read_rollup, round_for_export
from hazeline.sources.tables import read_readings
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.faults import Stopped, stopping_at_commit
from tests.rows import DAY, add_file, air, make_archive_row, parse_local_time, weather

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
FLOAT_STRATEGY = st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, 1.001])


def test_fills_gaps_and_records_fill_method(spark, tables, output_dir):
    series = [None, 10, None, None, 40, None]
    daily_rows = [
        make_archive_row(f"2024-05-0{day}", pm2_5_mean=value)
        for day, value in enumerate(series, 1)
        if day != 3
    ]
    fills_df = plans.fill_archive_gaps(
        spark, tables(daily_archive=daily_rows), output_dir
    )
    actual = values(
        fills_df.filter("measure_name = 'pm2_5_mean'"),
        "filled_value",
        "method",
        "gap_days",
    )
    assert actual == [
        (10, "backward", 1),
        (20, "linear", 2),
        (30, "linear", 2),
        (40, "forward", 1),
    ]
    daily_df = spark.read.parquet(f"{output_dir}/fill_archive_gaps/daily")
    expected = [(value, 0, None) for value in (10, 10, 20, 30, 40, 40)]
    assert values(daily_df, "pm2_5_mean", "precipitation_sum", "ozone_mean") == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.none() | FLOAT_STRATEGY, min_size=1, max_size=12),
        min_size=6,
        max_size=10,
    )
)
def test_interpolates_each_station_independently(spark, station_series):
    rows = [
        (key, date(2024, 1, 1) + offset * DAY, value)
        for key, series in enumerate(station_series)
        for offset, value in enumerate(series)
    ]
    daily_df = spark.createDataFrame(
        rows, "station_id BIGINT, obs_date DATE, value DOUBLE"
    )
    expected = []
    for series in station_series:
        observed = {
            offset: value for offset, value in enumerate(series) if value is not None
        }
        expected += (
            list(np.interp(range(len(series)), list(observed), list(observed.values())))
            if observed
            else series
        )
    filled = values(interpolate(daily_df, ["value"]), "station_id", "obs_date", "value")
    assert [value for *_, value in filled] == pytest.approx(expected, abs=1e-6)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(FLOAT_STRATEGY, min_size=1, max_size=40), min_size=6, max_size=10)
)
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    quantiles = {"lowest": 0, "middle": 0.5, "high": 0.95, "highest": 1}
    actual_df = compute_exact_quantiles(
        spark.createDataFrame(rows, "key INT, level DOUBLE"),
        ["key"],
        "level",
        quantiles,
    )
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())))
        for key, group in enumerate(groups)
    ]
    np.testing.assert_allclose(
        values(actual_df, "key", "value_count", *quantiles), expected, atol=1e-6
    )


def test_each_feed_is_filled_only_within_its_date_range(spark, tables):
    data_dir = tables(
        weather_hourly=[
            weather("2024-05-01 10:00", wdir=350, prcp=4),
            weather("2024-05-03 10:00", wdir=10, prcp=6),
        ],
        air_hourly=[air("2024-05-05 23:00", uv_index=1)],
    )
    daily_df = plans.build_daily_table(spark, data_dir)
    assert values(
        daily_df,
        "obs_date",
        "wind_direction_mean",
        "precipitation_sum",
        "pm2_5_mean",
        "qa_flags",
    ) == [
        (date(2024, 5, 1), 350, 4, None, ""),
        (date(2024, 5, 2), 180, 0, None, ""),
        (date(2024, 5, 3), 10, 6, None, ""),
        (date(2024, 5, 5), None, None, 20, "AQ-LOGIC-2"),
    ]


def test_weekly_export_is_labelled_by_week_ending_sunday(spark, tables, output_dir):
    pressures = {"2024-12-28": 1000, "2024-12-29": 1000.25, "2024-12-30": 900}
    rows = [weather(f"{day} 10:00", pres=pres) for day, pres in pressures.items()]
    plans.build_weekly_table(
        spark,
        tables(weather_hourly=rows, air_hourly=[air("2024-12-09 10:00")]),
        output_dir,
    )
    (path,) = Path(output_dir, "build_weekly_table/weekly/station_id=1").iterdir()
    assert path.read_text().splitlines() == [
        "time,pressure_mean,pressure_std,qa_flags",
        "2024-12-15 00:00:00+07:00,,0.0,",
        "2024-12-22 00:00:00+07:00,,0.0,",
        "2024-12-29 00:00:00+07:00,1000.12,0.18,",
        "2025-01-05 00:00:00+07:00,900.0,0.0,W-BOUND-3",
    ]


@pytest.mark.parametrize("grain", ["daily", "weekly", "monthly"])
def test_exported_rollups_round_trip_with_rounding(
    spark, awkward_dir, output_dir, grain
):
    job_name = f"build_{grain}_table"
    rollup_df = getattr(plans, job_name)(
        spark, awkward_dir, output_dir, zone="America/New_York"
    )
    assert_frames_equal(
        read_rollup(spark, f"{output_dir}/{job_name}", grain),
        round_for_export(rollup_df),
        tolerance=0,
    )


def test_interrupted_and_repeated_refresh_matches_full_rebuild(
    spark, awkward_dir, output_dir
):
    with stopping_at_commit("daily", 1), pytest.raises(Stopped):
        plans.refresh_after_late_readings(spark, awkward_dir, output_dir)
    for _ in range(2):
        changes_df = plans.refresh_after_late_readings(spark, awkward_dir, output_dir)
        assert_frames_equal(
            changes_df, run_reference_query("refresh_after_late_readings", awkward_dir)
        )
    daily_df = IncrementalDailyTable(
        spark, f"{output_dir}/refresh_after_late_readings"
    ).daily.read()
    assert_frames_equal(
        daily_df.drop("outcome"),
        run_reference_query("build_daily_table", awkward_dir),
        tolerance=1e-6,
    )


def test_refresh_without_late_readings_returns_no_changes(spark, tables):
    data_dir = tables(
        weather_hourly=[weather("2024-05-01 10:00")],
        air_hourly=[air("2024-05-01 10:00")],
    )
    assert plans.refresh_after_late_readings(spark, data_dir).isEmpty()


def test_refresh_ingests_readings_received_after_publish(
    spark, awkward_dir, output_dir
):
    table = IncrementalDailyTable(spark, output_dir)
    table.publish(
        lambda feed: read_readings(spark, awkward_dir, feed).filter("seq <= 9000")
    )
    table.refresh(lambda feed: read_readings(spark, awkward_dir, feed))
    assert_frames_equal(
        table.daily.read().drop("outcome"),
        run_reference_query("build_daily_table", awkward_dir),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_rerun_ingests_on_time_and_late_readings(spark, tables, output_dir, stopped):
    data_dir = tables(
        weather_hourly=[weather("2024-05-01 10:00", temp=20)],
        air_hourly=[air("2024-05-01 10:00")],
    )
    with stopping_at_commit("daily", 1 if stopped else 9), suppress(Stopped):
        plans.refresh_after_late_readings(spark, data_dir, output_dir)
    late_reading = weather(
        "2024-06-03 10:00", temp=32, received_at=parse_local_time("2024-06-09 10:00")
    )
    add_file(
        data_dir,
        "weather_hourly",
        [
            weather("2024-05-02 10:00", temp=40),
            weather("2024-05-01 11:00"),
            late_reading,
        ],
    )
    plans.refresh_after_late_readings(spark, data_dir, output_dir)
    daily_df = IncrementalDailyTable(
        spark, f"{output_dir}/refresh_after_late_readings"
    ).daily.read()
    assert_frames_equal(
        daily_df.drop("outcome"), run_reference_query("build_daily_table", data_dir)
    )
