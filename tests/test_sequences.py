"""Test per-station time-series jobs at the boundaries between their time blocks."""

from datetime import timedelta

from hazeline import plans
from tests.compare import values
from tests.rows import HOUR, air, parse_local_time, weather

# Midnight in UTC, where one block ends and the next begins.
BLOCK_BOUNDARY = parse_local_time("2024-05-02 07:00")
MICROSECOND = timedelta(microseconds=1)


def test_stuck_run_spans_days_and_ends_at_null_or_gap(spark, tables):
    times = [BLOCK_BOUNDARY + hours * HOUR for hours in range(-1, 57)] + [
        BLOCK_BOUNDARY + hours * HOUR + MICROSECOND for hours in range(57, 63)
    ]
    rows = [
        weather(time, pres=900 + i, temp=None if i == 50 else 25)
        for i, time in enumerate(times)
    ]
    runs = plans.stuck_sensor_runs(spark, tables(weather_hourly=rows, air_hourly=[]))
    assert values(runs, "measure_name", "readings") == [("temp", 7), ("temp", 50)]


def test_different_value_just_before_block_boundary_splits_stuck_run(spark, tables):
    rows = [
        weather(BLOCK_BOUNDARY + hours * HOUR, pres=1000 + hours)
        for hours in range(-7, 7)
    ]
    data_dir = tables(
        weather_hourly=[*rows, weather(BLOCK_BOUNDARY - MICROSECOND, temp=26)],
        air_hourly=[],
    )
    assert values(plans.stuck_sensor_runs(spark, data_dir), "readings") == [7, 7]


def test_spike_detection_uses_valid_neighbours_within_two_hours_on_each_side(
    spark, tables
):
    def make_series(station_id: int, *points: tuple[timedelta, float]) -> list[dict]:
        return [
            weather(BLOCK_BOUNDARY + offset, station_id=station_id, temp=temp)
            for offset, temp in points
        ]

    rows = [
        *make_series(1, (-2 * HOUR, 20), (-HOUR, 99), (0 * HOUR, 26), (2 * HOUR, 20)),
        *make_series(2, (-HOUR, 30), (-MICROSECOND, 24), (2 * HOUR - MICROSECOND, 30)),
        *make_series(3, (-2 * HOUR - MICROSECOND, 20), (0 * HOUR, 26), (HOUR, 20)),
        *make_series(4, (-HOUR, 27.2), (0 * HOUR, 32.2), (HOUR, 27.2)),
    ]
    spikes = plans.temperature_spikes(spark, tables(weather_hourly=rows))
    assert values(spikes, "station_id", "direction") == [(1, "up"), (2, "down")]


def test_weather_asof_join_has_three_hour_tolerance_and_preserves_nulls(spark, tables):
    offsets = [-3 * HOUR, -HOUR - MICROSECOND, -HOUR, 2 * HOUR, 2 * HOUR + MICROSECOND]
    data_dir = tables(
        weather_hourly=[
            weather(BLOCK_BOUNDARY - 2 * HOUR, pres=1001),
            weather(BLOCK_BOUNDARY - HOUR, pres=1002, temp=None),
        ],
        air_hourly=[
            air(BLOCK_BOUNDARY + offset, pm2_5=i) for i, offset in enumerate(offsets)
        ],
    )
    matched = values(
        plans.air_with_latest_weather(spark, data_dir), "pm2_5", "pres", "temp"
    )
    assert matched == [
        (0, None, None),
        (1, 1001, 25),
        (2, 1002, None),
        (3, 1002, None),
        (4, None, None),
    ]


def test_air_reading_between_two_rain_events_counts_for_both(spark, tables):
    data_dir = tables(
        weather_hourly=[
            weather(BLOCK_BOUNDARY + hours * HOUR, prcp=1) for hours in (-6, -3, 3)
        ],
        air_hourly=[
            air(BLOCK_BOUNDARY - 3 * HOUR, pm2_5=99),
            air(BLOCK_BOUNDARY, pm2_5=10),
            air(BLOCK_BOUNDARY + 6 * HOUR + MICROSECOND, pm2_5=99),
        ],
    )
    events = values(
        plans.rain_washout(spark, data_dir), "rain_total", "pm_before", "pm_after"
    )
    assert events == [(1, 10, None), (2, None, 10)]
