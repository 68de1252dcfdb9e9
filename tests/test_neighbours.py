"""Tests for spatial joins, connected components and neighbour-based gap filling."""

from datetime import date
from random import Random
from statistics import mean

import pandas as pd
import pytest

from hazeline import plans
from hazeline.operators.components import connected_components
from hazeline.operators.places import join_within_radius
from hazeline.sources.tables import read_table
from tests.compare import assert_frames_equal, to_pandas, run_reference_query, values
from tests.rows import make_archive_row, make_station, weather


@pytest.mark.parametrize("radius_km", [5, 35, 30_000])
def test_grid_radius_join_matches_cross_join(spark, tables, radius_km):
    rng = Random(1)
    centres = [(0, 0), (10, 180), (89.8, 20), (-60, -90)]
    coords = [
        (lat + rng.uniform(-0.2, 0.2), lon + rng.uniform(-0.3, 0.3))
        for lat, lon in centres * 25
    ]
    data_dir = tables(
        stations=[
            make_station(key, lat, (lon + 180) % 360 - 180)
            for key, (lat, lon) in enumerate(coords)
        ]
    )
    stations_df = read_table(spark, data_dir, "stations")
    pairs_df = join_within_radius(stations_df, stations_df, radius_km).where(
        "station_id != near_station_id"
    )
    expected = run_reference_query("station_distances", data_dir).query(
        f"km <= {radius_km}"
    )
    assert_frames_equal(
        pairs_df.selectExpr(
            "station_id", "near_station_id AS neighbour_id", "distance_km AS km"
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, node) for node in range(5001, 6000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-7, -7)], "source BIGINT, target BIGINT"
    )
    components = (
        to_pandas(connected_components(edges_df))
        .groupby("component")
        .node.agg(["min", "max", "size"])
    )
    assert sorted(components.itertuples(index=False)) == [
        (-2, -1, 2),
        (0, 2000, 2001),
        (5000, 5999, 1000),
    ]


def test_gap_fill_matches_iterative_reference(spark, any_dir):
    cells = (
        run_reference_query("archive_cells", any_dir)
        .query("measure_name == 'pm2_5_mean'")
        .set_index(["station_id", "obs_date"])
    )
    neighbours = (
        run_reference_query("station_distances", any_dir)
        .query("km <= 5")
        .groupby("station_id")
        .neighbour_id.agg(list)
        .to_dict()
    )
    known_values = cells.value.dropna().to_dict()
    gaps = dict.fromkeys(cells.index.difference(list(known_values)), (None, None, None))
    for round_no in range(1, len(neighbours) + 1):
        donor_values = {
            (key, day): [
                known_values[neighbour_id, day]
                for neighbour_id in neighbours.get(key, [])
                if (neighbour_id, day) in known_values
            ]
            for key, day in gaps.keys() - known_values.keys()
        }
        filled = {
            gap: (mean(donors), round_no, len(donors))
            for gap, donors in donor_values.items()
            if donors
        }
        gaps |= filled
        known_values |= {gap: value for gap, (value, *_) in filled.items()}
    actual_df = plans.neighbour_gap_fill(spark, any_dir)
    assert_frames_equal(
        actual_df,
        pd.DataFrame(
            [(*gap, *fill) for gap, fill in gaps.items()], columns=actual_df.columns
        ),
    )


def test_gap_fill_propagates_along_long_station_chain(spark, tables):
    positions = {key: key for key in range(26)} | {-1: 1, 99: 99}
    stations = [
        make_station(key, 0, 0.04 * position) for key, position in positions.items()
    ]
    daily_rows = [
        make_archive_row("2024-05-01", station_id=key, pm2_5_mean=None if key else 30)
        for key in positions
    ]
    actual_df = plans.neighbour_gap_fill(
        spark, tables(stations=stations, daily_archive=daily_rows)
    )
    chain_fills = [(key, 30, key, 2 if key == 2 else 1) for key in range(1, 26)]
    expected = [(-1, 30, 1, 1), *chain_fills, (99, None, None, None)]
    assert (
        values(actual_df, "station_id", "filled_value", "round_no", "donors")
        == expected
    )


def test_detects_thermometer_shift_change_point(spark, tables):
    readings = [
        weather(
            f"2024-05-{day:02} 12:00",
            station_id=key,
            temp=20 + day % 7 + (2 if key == 1 and day >= 12 else 0),
        )
        for key in range(1, 5)
        for day in range(1, 21)
    ]
    data_dir = tables(
        weather_hourly=readings,
        stations=[make_station(key, 0, key / 100) for key in range(1, 5)],
    )
    (shift,) = plans.thermometer_shifts(spark, data_dir).collect()
    assert tuple(shift) == (1, date(2024, 5, 12), 11, 9, 0, 2, pytest.approx(1))


@pytest.mark.parametrize(
    "name",
    [
        "neighbour_temperature_check",
        "point_daily_temperature",
        "regional_pollution_events",
    ],
)
def test_dense_clusters_near_radius_boundary_match_cross_join(spark, tables, name):
    rng = Random(2)
    stations = [
        make_station(key, rng.uniform(0, 0.036), key % 3 * 0.12 + rng.uniform(0, 0.036))
        for key in range(450)
    ]
    reporting_rates = dict(zip(range(1, 10, 2), (1, 0.3, 0.1, 0.05, 0.01)))
    station_days = [
        (day, key)
        for day, rate in reporting_rates.items()
        for key in range(450)
        if rng.random() < rate
    ]
    base_request = {
        "start_date": date(2024, 5, 1),
        "end_date": date(2024, 5, 9),
        "latitude": 0.02,
    }
    data_dir = tables(
        stations=stations,
        weather_hourly=[
            weather(f"2024-05-0{day} 10:00", station_id=key, temp=key % 41)
            for day, key in station_days
        ],
        daily_archive=[
            make_archive_row(f"2024-05-0{day}", station_id=key, pm2_5_mean=60)
            for day, key in station_days
        ],
        extract_requests=[
            base_request | {"request_id": key, "longitude": key / 50}
            for key in range(30)
        ],
    )
    assert_frames_equal(
        getattr(plans, name)(spark, data_dir), run_reference_query(name, data_dir)
    )
