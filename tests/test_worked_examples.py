"""Check jobs against hand-computed results, covering boundary values and ties. Malformed inputs are synthetic."""

from datetime import date

from pytest import approx

from hazeline import plans, streaming
from tests.compare import values
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    WEATHER_HEADER,
    air,
    make_archive_row,
    parse_local_time,
    read_csv_rows,
    make_download,
    report,
    make_response,
    make_station,
    weather,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
DEGREES_PER_KM = 1 / 111.19492664455873


def rows(df, *columns: str) -> list:
    return values(df, *(columns or df.columns))


def make_daily_series(
    start_date: date = MAY, station_id: int = 1, **measures: list
) -> list[dict]:
    """Build daily archive rows for consecutive dates, beginning at `start_date`."""
    daily_measures = (
        dict(zip(measures, day_values)) for day_values in zip(*measures.values())
    )
    return [
        make_archive_row(start_date + offset * DAY, station_id=station_id, **day)
        for offset, day in enumerate(daily_measures)
    ]


def test_raw_file_audit(spark, tables):
    lines = [
        WEATHER_HEADER,
        "2024-05-01 03:00:00",
        "",
        "2024-05-01 10:00:00+07:00",
        "x,1,2,3,4,5,6",
        WEATHER_HEADER,
    ]
    file_contents = [
        lines,
        lines,
        [""],
        ["time,temp", "2024-05-01 03:00:00,1"],
        [WEATHER_HEADER, "never"],
    ]
    files = [
        make_download(*content, file_id=file_id)
        for file_id, content in enumerate(file_contents)
    ] + [make_download(*lines, file_id=5, station_id=2)]
    audit = plans.raw_file_audit(spark, tables(raw_files=files)).drop(
        "station_id", "dataset", "first_time", "last_time"
    )
    assert rows(audit) == [
        (0, "ok", 2, 1, 1, 1, None),
        (1, "ok", 2, 1, 1, 1, 0),
        (2, "empty", 0, 0, 0, 0, None),
        (3, "bad_header", 0, 0, 0, 0, None),
        (4, "no_rows", 0, 0, 1, 0, None),
        (5, "ok", 2, 1, 1, 1, None),
    ]


def test_raw_timezone_check(spark, tables):
    times = [
        f"2024-05-01 {time}"
        for time in ("16:59:59", "17:00:00", "17:00:00Z", "23:00:00+07:00")
    ]
    result = plans.raw_timezone_check(
        spark, tables(raw_files=[make_download(WEATHER_HEADER, *times)])
    )
    expected = [
        ("+07:00", 1, 25, False, 0),
        ("Z", 1, 25, True, 1),
        ("none", 2, 50, True, 1),
    ]
    assert rows(result.drop("station_id", "dataset")) == expected


def test_non_numeric_cells(spark, tables):
    lines = [
        '2024-05-01 03:00:00,none,None," 12,5",-.5e1,1e999',
        "2024-05-01 04:00:00,1d,N/A",
    ]
    result = plans.non_numeric_cells(
        spark, tables(raw_files=[make_download(WEATHER_HEADER, *lines)])
    )
    expected = [
        (2, "pres", "1e999"),
        (2, "temp", "none"),
        (2, "wspd", "12,5"),
        (3, "temp", "1d"),
    ]
    assert rows(result, "line_no", "measure_name", "cell_text") == expected


def test_merge_files_into_store(spark, tables):
    files = [
        make_download(WEATHER_HEADER, "2024-05-01 04:00:00,1", file_id=2),
        make_download(
            WEATHER_HEADER,
            "2024-05-01 03:00:00,2",
            "2024-05-01 04:00:00,3",
            "2024-05-01 04:00:00,4",
            file_id=1,
        ),
    ]
    data_dir = tables(
        raw_files=files, weather_hourly=[weather("2024-05-01 10:00", temp=NAN)]
    )
    result = plans.merge_files_into_store(spark, data_dir)
    assert rows(result, "origin", "file_id", "temp") == [
        ("file", 1, 3),
        ("store", None, None),
    ]


def test_flag_lineage(spark, tables):
    times = [
        "2024-05-31 23:00",
        "2024-05-01 00:00",
        "2024-05-01 01:00",
        "2024-06-01 00:00",
        "2024-06-01 00:00",
    ]
    readings = [weather(time, temp=46, seq=seq) for seq, time in enumerate(times)]
    result = plans.flag_lineage(spark, tables(weather_hourly=readings, air_hourly=[]))
    columns = ("month_start", "rule_id", "readings", "flagged_days", "first_seq")
    assert rows(result, *columns) == [
        (MAY, "W-BOUND-1", 3, 2, 1),
        (JUNE, "W-BOUND-1", 1, 1, 3),
    ]


def test_cleaning_bias(spark, tables):
    readings = [
        air(f"2024-05-0{day} 10:00", pm2_5=value)
        for day, value in ((1, 50), (1, 70), (2, -20), (3, NAN))
    ]
    assert rows(plans.cleaning_bias(spark, tables(air_hourly=readings))) == [
        (1, MAY, 3, 1, 20, 50, 1, 0)
    ]


def test_frequent_fault_values(spark, tables):
    readings = [
        weather("2024-05-01 10:00", temp=temp)
        for temp in [-999, -999, *range(50, 88), *[45] * 9, NAN]
    ]
    assert rows(
        plans.frequent_fault_values(
            spark, tables(weather_hourly=readings, air_hourly=[])
        )
    ) == [("temp", -999, 2, 40)]


def test_response_station_agreement(spark, tables):
    readings = [air(f"2024-05-01 0{hour}:00", ozone=30) for hour in range(3)]
    responses = [
        make_response("2024-05-01 00:00", [99, 99, 99]),
        make_response("2024-05-01 00:00", [37, 29, -1]),
    ]
    result = plans.response_station_agreement(
        spark, tables(air_hourly=readings, air_responses=responses)
    )
    assert rows(result.filter("measure_name = 'ozone'")) == [
        (1, "ozone", 2, 30, 3, 4, 5)
    ]


def test_fill_air_from_service(spark, tables, output_dir):
    readings = [air("2024-05-01 00:00", ozone=30), air("2024-05-01 01:00", ozone=-1)]
    responses = [
        make_response("2024-05-01 00:00", [20, 10, 4, NAN]),
        make_response("2024-05-01 00:00", [7], station_id=2),
    ]
    result = plans.fill_air_from_service(
        spark, tables(air_hourly=readings, air_responses=responses), output_dir
    )
    expected = [(1, 4, 1, 1.5, 6), (1, 10, 1, 1.5, 15), (2, 7, 0, 1, 7)]
    assert (
        rows(result.filter("measure_name = 'ozone'").drop("obs_time", "measure_name"))
        == expected
    )
    completed = spark.read.parquet(f"{output_dir}/fill_air_from_service/completed")
    assert rows(completed.selectExpr("ozone", "filled != '' AS marked")) == [
        (6, True),
        (7, True),
        (15, True),
        (30, False),
    ]


def test_qa_report_preview(spark, tables):
    summary = dict.fromkeys("aHGFEDCBA", {})
    files = [report("qa_summary.json", summary, file_id=file_id) for file_id in (2, 1)]
    result = plans.qa_report_preview(spark, tables(report_files=files))
    assert rows(result, "line_no", "report_id", "file_id")[-3:] == [
        (13, "G", 1),
        (14, "G", 2),
        (15, "H", 1),
    ]


def test_qa_run_changes(spark, tables):
    runs = {
        3: ("01", {"old": 9}),
        1: ("02", {"gone": 0, "up": 1, "down": 2, "same": None}),
        2: ("02", {"new": 0, "up": 2, "down": 1, "same": 0}),
    }
    files = [
        report(
            "qa_summary.json",
            {report_id: {"count": count}},
            run_id=run_id,
            written_at=parse_local_time(f"2025-01-{day} 00:00"),
        )
        for run_id, (day, counts) in runs.items()
        for report_id, count in counts.items()
    ]
    result = rows(
        plans.qa_run_changes(spark, tables(report_files=files)),
        "report_id",
        "trend",
        "previous_run",
        "latest_run",
    )
    assert result == [
        (trend, trend, 1, 2) for trend in ("down", "gone", "new", "same", "up")
    ]


def test_gap_fill_backtest(spark, tables):
    result = plans.gap_fill_backtest(
        spark, tables(daily_archive=make_daily_series(pm2_5_mean=[10, 16, 20, NAN, 40]))
    )
    assert rows(result) == [
        (1, "pm2_5_mean", 1, 1, 1, 6),
        (1, "pm2_5_mean", 3, 1, 5, 10),
    ]


def test_daily_in_report_zone(spark, tables):
    times = ("2024-11-03 10:59", "2024-11-03 12:30", "2024-11-03 13:30")
    readings = [
        weather(time, station_id=station_id) for time in times for station_id in (1, 2)
    ]
    stations = [
        make_station(1, report_zone="America/New_York"),
        make_station(2, report_zone="america/new_york"),
    ]
    result = plans.daily_in_report_zone(
        spark, tables(weather_hourly=readings, stations=stations)
    )
    expected = [
        (1, date(2024, 11, 2), 24, 1),
        (1, date(2024, 11, 3), 25, 2),
        (2, date(2024, 11, 3), 24, 3),
    ]
    assert rows(result, "station_id", "obs_date", "day_hours", "readings") == expected


def test_rainy_vs_polluted_days(spark, tables):
    days = [
        *make_daily_series(precipitation_sum=[1, 0.99, 5], pm2_5_mean=[50.01, 50, NAN]),
        make_archive_row("2024-07-01"),
    ]
    result = plans.rainy_vs_polluted_days(spark, tables(daily_archive=days * 2))
    assert rows(result.drop("station_id", "month_start")) == [
        ("05/2024", 2, 1),
        ("06/2024", 0, 0),
        ("07/2024", 0, 0),
    ]


def test_rain_pm_trend(spark, tables):
    days = make_daily_series(
        precipitation_sum=[0, 0.01, 2, 4], pm2_5_mean=[999, 49.97, 44, None]
    )
    days += make_daily_series(station_id=2, precipitation_sum=[3, 3], pm2_5_mean=[1, 2])
    expected = [(1, 2, 0.01, 2, approx(-3), approx(50)), (2, 2, 3, 3, None, None)]
    assert rows(plans.rain_pm_trend(spark, tables(daily_archive=days))) == expected


def test_rain_pm_density(spark, tables):
    days = make_daily_series(
        precipitation_sum=[0, 0.01, 5, 5.01, None], pm2_5_mean=[50, 45.01, 50, 50.01, 1]
    )
    result = plans.rain_pm_density(spark, tables(daily_archive=days, stations=[]))
    assert rows(result) == [
        ("unknown", 0, 50, 1, 25),
        ("unknown", 5, 50, 2, 50),
        ("unknown", 10, 55, 1, 25),
    ]


def test_pollution_episodes(spark, tables):
    days = make_daily_series(
        JUNE - DAY, pm2_5_mean=[51, 60, 60, 50, 70], precipitation_sum=[0, 0, 0, 8, 1]
    )
    second_episode_date = JUNE + 3 * DAY
    expected = [
        (1, JUNE - DAY, JUNE + DAY, 3, 57, 60, JUNE, 8),
        (
            1,
            second_episode_date,
            second_episode_date,
            1,
            70,
            70,
            second_episode_date,
            None,
        ),
    ]
    data_dir = tables(
        daily_archive=[
            *days,
            make_archive_row(second_episode_date + 2 * DAY, precipitation_sum=9),
        ]
    )
    assert rows(plans.pollution_episodes(spark, data_dir)) == expected


def test_rainy_season_pm(spark, tables):
    days = make_daily_series(
        precipitation_sum=[0.1, 0.2, 0.2, 0, 0, 0, 0.3, 0, None],
        pm2_5_mean=[60, 50, 52, 70, NAN, 20, 50, 50, 999],
    )
    days += make_daily_series(
        station_id=2, precipitation_sum=[0.1] * 9
    ) + make_daily_series(station_id=3, precipitation_sum=range(7))
    result = plans.rainy_season_pm(spark, tables(daily_archive=days), min_days=8)
    assert rows(result) == [(1, 2024, MAY + DAY, MAY + 2 * DAY, 2, 6, 51, 50, 1, 2)]


def test_weather_air_correlations(spark, tables):
    days = make_daily_series(wind_speed_mean=[1, 3, 2, 2], pm2_5_mean=[20, 30, 10, 20])
    result = plans.weather_air_correlations(spark, tables(daily_archive=days)).filter(
        "pairs > 0"
    )
    assert rows(result, "lag_days", "pairs", "correlation") == [
        (0, 4, approx(0.5)),
        (1, 3, approx(-1)),
        (2, 2, None),
        (3, 1, None),
    ]


def test_pollution_rose(spark, tables):
    hourly_values = [(5, 360, 50), (5, 348.75, 25), (5, 11.25, 75), (0, 0, 99)]
    data_dir = tables(
        weather_hourly=[
            weather(f"2024-05-01 0{hour}:00", wspd=wspd, wdir=wdir)
            for hour, (wspd, wdir, _) in enumerate(hourly_values)
        ],
        air_hourly=[
            air(f"2024-05-01 0{hour}:00", pm2_5=value)
            for hour, (*_, value) in enumerate(hourly_values)
        ],
    )
    assert rows(plans.pollution_rose(spark, data_dir)) == [
        (1, 0, 2, 0, 37.5, 50),
        (1, 1, 1, 1, 75, 50),
    ]


def test_diurnal_profile(spark, tables):
    pm_by_time = {"03 23:00": 10, "03 23:59": 30, "04 00:00": 5, "05 23:00": 7}
    holidays = [
        {
            "holiday_id": holiday_id,
            "start_date": date(2024, 5, 5),
            "end_date": date(2024, 5, 5),
        }
        for holiday_id in (1, 2)
    ]
    data_dir = tables(
        air_hourly=[
            air(f"2024-05-{time}", pm2_5=value) for time, value in pm_by_time.items()
        ],
        holidays=holidays,
    )
    expected = [
        (1, "holiday", 23, 1, 7, 7),
        (1, "weekend", 0, 1, 5, 5),
        (1, "workday", 23, 2, 20, 30),
    ]
    assert rows(plans.diurnal_profile(spark, data_dir)) == expected


def test_ozone_8h_peak(spark, tables):
    ozone = [20, 10, 10, 10, 10, 30, 15, 15, 10]
    readings = [
        air(parse_local_time("2024-04-30 19:00") + hour * HOUR, ozone=value)
        for hour, value in enumerate(ozone)
    ]
    assert rows(plans.ozone_8h_peak(spark, tables(air_hourly=readings))) == [
        (1, MAY, 4, 15, 0)
    ]


def write_point_request_tables(tables, readings: list[dict]) -> str:
    distances_km = {1: 0.05, 2: 1, 3: 2.0004, 4: 2.0001, 5: 2, 6: 34.99, 7: 35.01}
    request = {
        "request_id": 1,
        "latitude": 0,
        "longitude": 0,
        "start_date": MAY,
        "end_date": MAY + DAY,
    }
    stations = [
        make_station(station_id, 0, km * DEGREES_PER_KM)
        for station_id, km in distances_km.items()
    ]
    return tables(
        weather_hourly=readings, stations=stations, extract_requests=[request]
    )


def test_point_daily_temperature(spark, tables):
    stations_by_day = {1: range(1, 8), 2: (6, 7), 3: (1,)}
    readings = [
        weather(f"2024-05-0{day} 00:00", station_id=station_id, temp=station_id)
        for day in stations_by_day
        for station_id in stations_by_day[day]
    ]
    weighted_mean = (10 + 2 + 3 / 2.0004 + 4 / 2.0001) / (
        10 + 1 + 1 / 2.0004 + 1 / 2.0001
    )
    expected = [(1, MAY, 4, 1, approx(weighted_mean)), (1, MAY + DAY, 1, 6, approx(6))]
    assert (
        rows(
            plans.point_daily_temperature(
                spark, write_point_request_tables(tables, readings)
            )
        )
        == expected
    )


def test_point_hourly_weather(spark, tables, output_dir):
    readings = [
        weather("2024-05-01 10:30"),
        weather("2024-05-01 10:00", station_id=2, temp=NAN, pres=-999),
    ]
    readings += [
        weather("2024-05-01 10:00", station_id=station_id, temp=station_id)
        for station_id in range(2, 7)
    ]
    readings += [
        weather("2024-05-02 10:00", station_id=6),
        weather("2024-05-02 23:00", station_id=5),
    ]
    result = plans.point_hourly_weather(
        spark, write_point_request_tables(tables, readings), output_dir
    )
    assert rows(result, "nearest_station", "station_count", "temp", "pres") == [
        (2, 4, 3, -999),
        (5, 1, 25, 1000),
    ]
    written = read_csv_rows(output_dir, "point_hourly_weather/extracts/request_id=1")
    assert [row["time"] for row in written] == [
        "2024-05-01 10:00:00+07:00",
        "2024-05-02 23:00:00+07:00",
    ]


def test_regional_pollution_events(spark, tables):
    stations = [
        make_station(station_id, 0, km * DEGREES_PER_KM)
        for station_id, km in {1: 0, 2: 9.99, 3: 19.98, 4: 29.99}.items()
    ]
    pm_by_station = {
        1: [50, 60, 50, 70],
        2: [50, 61],
        3: [51, 62],
        4: [80, 80],
        5: [90, 90],
    }
    days = [
        day
        for station_id, pm_values in pm_by_station.items()
        for day in make_daily_series(station_id=station_id, pm2_5_mean=pm_values)
    ]
    result = plans.regional_pollution_events(
        spark, tables(daily_archive=days, stations=stations)
    ).drop("end_date")
    assert rows(result) == [
        (MAY, 3, 3, 4, 62),
        (MAY, 4, 1, 2, 80),
        (MAY, 5, 1, 2, 90),
        (MAY + 3 * DAY, 1, 1, 1, 70),
    ]


def test_province_monthly_rollup(spark, tables):
    days = make_daily_series(pm2_5_mean=[10, 50, NAN]) + make_daily_series(
        station_id=2, pm2_5_mean=[60]
    )
    result = plans.province_monthly_rollup(
        spark, tables(daily_archive=days, stations=[make_station(1, city_id=7)])
    )
    assert rows(result.drop("month_start")) == [
        ("city", "7", 1, 2, 0, 30, approx(48)),
        ("city", "unknown", 1, 1, 1, 60, 60),
        ("network", "all", 2, 3, 1, 40, approx(59)),
        ("province", "unknown", 2, 3, 1, 40, approx(59)),
    ]


def test_most_polluted_stations(spark, tables):
    pm_by_station = {
        20: [999] * 19,
        21: [51] + [0] * 19,
        22: [50] * 20,
    } | dict.fromkeys(range(1, 11), [40] * 20)
    days = [
        day
        for station_id, pm_values in pm_by_station.items()
        for day in make_daily_series(station_id=station_id, pm2_5_mean=pm_values)
    ]
    result = plans.most_polluted_stations(
        spark, tables(daily_archive=days, stations=[])
    )
    assert rows(result, "place", "station_id") == list(
        enumerate([21, 22, *range(1, 9)], 1)
    )


def test_stream_rule_counts(spark, tables):
    pm_by_arrival_time = {"12:00": 201, "12:59": 200, "13:00": NAN}
    readings = [
        air(
            "2024-05-01 10:00",
            received_at=parse_local_time(f"2024-05-01 {time}"),
            pm2_5=pm,
        )
        for time, pm in pm_by_arrival_time.items()
    ]
    result = streaming.stream_rule_counts(
        spark, tables(air_hourly=readings, weather_hourly=[])
    )
    expected = [
        (parse_local_time("2024-05-01 12:00"), "AQ-LOGIC-1", 2, 1, 50),
        (parse_local_time("2024-05-01 13:00"), "MISSING-1", 1, 1, 100),
    ]
    assert (
        result.count() == 8
        and rows(result.filter("hit_count > 0").drop("dataset")) == expected
    )


def test_stream_daily_air(spark, tables):
    measurements = [
        ("01 00:00", 10),
        ("01 00:00", 99),
        ("01 23:59", 30),
        ("03 00:00", -1),
    ]
    result = streaming.stream_daily_air(
        spark,
        tables(
            air_hourly=[air(f"2024-05-{time}", pm2_5=pm) for time, pm in measurements]
        ),
    )
    expected = [(MAY, 2, 20, 29, ""), (MAY + 2 * DAY, 1, None, None, "AQ-NEG-1")]
    assert (
        rows(result, "obs_date", "readings", "pm2_5_mean", "pm2_5_p95", "qa_flags")
        == expected
    )
