"""Generators for small test tables rich in edge cases. All data is synthetic, including the malformed text."""

import json
from datetime import date, timedelta
from random import Random

from hazeline.schema import (
    AIR_MEASURES,
    DAILY_MEASURES,
    DATASET_MEASURES,
    WEATHER_MEASURES,
)
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    air,
    make_archive_row,
    parse_local_time,
    make_download,
    report,
    make_response,
    make_station,
    weather,
)

_EDGE_CASE_VALUES = {
    "temp": [0, 45, -0.1, 45.1, 18, 38, -999, 33],
    "prcp": [-1, -0.0, 0.1, 1, 12.5, 0.3, 2],
    "wspd": [0, -0.0, -2],
    "wdir": [0, 360, 361, -1, 11.25, 348.75, 270],
    "pres": [950, 1050, 949.9, 1050.1, 0, 980],
    "pm10": [0, -5, 20, 50],
    "pm2_5": [0, -999, 50, 200, 200.1],
    "uv_index": [0.1, 0.2, 7, -1],
    "ozone": [0, -1],
    "carbon_monoxide": [0, -9999],
}
_TYPICAL_RANGES = {
    "temp": (22, 28),
    "wspd": (1, 9),
    "wdir": (1, 359),
    "pres": (995, 1015),
    "pm2_5": (30, 80),
}

# Covers duplicate coordinates, both sides of the antimeridian, a pole and missing coordinates. Station 9 is omitted.
_STATIONS = [
    make_station(
        -3,
        10,
        179.99,
        province="Coast",
        city_id=1,
        report_zone="America/New_York",
        station_name=" Pier ",
    ),
    make_station(
        1, 10, 179.99, province="Coast", city_id=1, report_zone="Australia/Lord_Howe"
    ),
    make_station(
        2, 10, 179.99, province="Coast ", city_id=1, report_zone="asia/bangkok"
    ),
    make_station(3, 10.01, -179.98, province="Coast", city_id=2, report_zone="+05:00"),
    make_station(4, 10.02, -179.94, province="unknown", report_zone="America/Santiago"),
    make_station(5, 89.99, 0, province="Ice", city_id=3, report_zone="PST"),
    make_station(6, 89.99, 180, province="Ice", city_id=3, report_zone="UTC"),
    make_station(7, None, 10, report_zone=""),
    make_station(2**40, NAN, NAN, province="Coast"),
]
_STATION_IDS = [station["station_id"] for station in _STATIONS] + [9]

# Periods that span year boundaries, a leap day and daylight saving time transitions.
_PERIOD_STARTS = (
    "2023-12-31 09:00",
    "2024-02-28 20:00",
    "2024-03-09 20:00",
    "2024-04-06 08:00",
    "2024-12-31 00:00",
)


def _generate_value(rng: Random, measure: str) -> float | None:
    if rng.random() < 0.15:
        return rng.choice([*_EDGE_CASE_VALUES[measure], None, NAN])
    if measure in ("prcp", "uv_index"):
        return rng.choice([0, 0, 0, 0.4])
    return round(rng.uniform(*_TYPICAL_RANGES.get(measure, (70, 300))), 1)


def _generate_readings(
    rng: Random, make_row, measures: tuple[str, ...], station_ids: list[int]
) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    intervals = [HOUR] * 30 + [
        HOUR + epsilon,
        HOUR / 3,
        epsilon,
        2 * HOUR,
        3 * HOUR,
        3 * HOUR + epsilon,
        5 * HOUR,
        49 * HOUR,
    ]
    delays = [HOUR / 6] * 20 + [
        -HOUR,
        9 * HOUR,
        DAY,
        DAY + epsilon,
        3 * DAY,
        3 * DAY + epsilon,
        70 * DAY,
    ]
    rows = []
    for station_id in station_ids:
        null_measure = rng.choice([*measures, *[None] * 10])
        for start in rng.sample(_PERIOD_STARTS, 1 if station_id == 9 else 4):
            obs_time = parse_local_time(start)
            remaining_run_length = 0
            for _ in range(1 if station_id == 7 else 60):
                if remaining_run_length <= 0:
                    values = {
                        name: (
                            None if name == null_measure else _generate_value(rng, name)
                        )
                        for name in measures
                    }
                    remaining_run_length = rng.choice([1] * 30 + [6, 7, 30])
                remaining_run_length -= 1
                for duplicate_index in range(rng.choice([1] * 10 + [2, 4])):
                    overrides = {
                        name: _generate_value(rng, name)
                        for name in measures
                        if duplicate_index and rng.random() < 0.3
                    }
                    received_at = obs_time + rng.choice(delays)
                    rows.append(
                        make_row(
                            obs_time,
                            station_id=station_id,
                            received_at=received_at,
                            **values | overrides,
                        )
                    )
                obs_time += rng.choice(intervals)
                if rng.random() < 0.3:
                    obs_time = obs_time.replace(minute=0, second=0, microsecond=0)
    rows.sort(key=lambda row: row["received_at"])
    return [row | {"seq": 10 * index - 500} for index, row in enumerate(rows)]


def _downloads(rng: Random) -> list[dict]:
    edge_case_cells = [
        "",
        "N/A",
        " nan ",
        "none",
        "Error",
        "inf",
        "1e999",
        "1d",
        '"12,5"',
        "٣",
    ]
    edge_case_cells += ['" 7.5 "', "+.5", "5.", "1E1"]
    edge_case_timestamps = [
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10",
        " 2024-03-10 10:00:00",
        "time",
        "",
    ]
    files = [
        make_download(csv_text=text)
        for text in (None, "", "\n", "\N{BYTE ORDER MARK}", "<html>Busy</html>")
    ]
    for _ in range(40):
        dataset = rng.choice(list(DATASET_MEASURES))
        time_columns = rng.choice(
            [["time"], ["time"], ["date"], ["date", "time"], ["TIME"]]
        )
        columns = [
            *time_columns,
            *DATASET_MEASURES[dataset][: rng.choice([5] * 9 + [4])],
            "note",
        ]
        rng.shuffle(columns)
        lines = [
            ",".join(f'"{name}"' if rng.random() < 0.1 else name for name in columns)
        ]
        start = parse_local_time(
            rng.choice([*_PERIOD_STARTS[1:3], "2024-02-06 00:00", "2024-02-12 00:00"])
        )
        for step in range(rng.choice([0, 30, 60])):
            time_format = rng.choice(
                [
                    "%F %T",
                    "%FT%TZ",
                    "%F %T+07:00",
                    "%F %T-05:00",
                    "%FT%T+05:30",
                    '"%F %T+00:00"',
                ]
            )
            timestamp = (
                rng.choice(edge_case_timestamps)
                if rng.random() < 0.1
                else (start + 2 * step * HOUR).strftime(time_format)
            )
            cells = {
                "time": timestamp,
                "date": timestamp if time_columns == ["date"] else "2020-01-01",
                "note": '"a ""b"", c"',
            }
            for name in DATASET_MEASURES[dataset]:
                cells[name] = (
                    rng.choice(edge_case_cells)
                    if rng.random() < 0.05
                    else str(_generate_value(rng, name))
                )
            fields = [cells.get(name, "") for name in columns]
            lines.append(
                ",".join(rng.choice([fields] * 12 + [fields[:-2], [*fields, ""], []]))
            )
        text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
            ["\n", "\r\n"]
        ).join([*lines, ""])
        download_kwargs = {
            "csv_text": text,
            "dataset": dataset,
            "station_id": rng.choice([1, 2, 50]),
        }
        files += [
            make_download(**download_kwargs) for _ in range(rng.choice([1, 1, 1, 3]))
        ]
    return [*files, make_download(csv_text=files[-1]["csv_text"], dataset="pollen")]


def _generate_responses(rng: Random) -> list[dict]:
    invalid_overrides = [
        {"interval_s": 0},
        {"end_s": None},
        {"end_s": 0},
        {"ozone": None},
        {"pm10": []},
        {"start_s": -(2**63)},
    ]
    rows = [
        make_response(_PERIOD_STARTS[1], [1, 2], **overrides)
        for overrides in invalid_overrides
    ]
    for _ in range(25):
        length = rng.randint(1, 30)
        values_by_measure = {
            name: [_generate_value(rng, name) for _ in range(length)]
            for name in AIR_MEASURES
        }
        fetched_at = parse_local_time("2024-06-01 00:00") + rng.randint(0, 2) * DAY
        row = make_response(
            rng.choice(_PERIOD_STARTS[:2]),
            [0] * length,
            fetched_at=fetched_at,
            **values_by_measure,
        )
        row |= {
            "station_id": rng.choice([1, 2, 50]),
            "end_s": row["end_s"] - rng.choice([0, 0, 1, 3599, 3600]),
        }
        rows += [row] * rng.choice([1, 1, 3])
    return rows


def _generate_requests(rng: Random) -> list[dict]:
    dates = [
        date.min,
        date.max,
        None,
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(2024, 4, 7),
    ]
    measure_lists = [
        None,
        [],
        ["temp"],
        ["TEMP", None, "pres", "pres", "fog"],
        list(WEATHER_MEASURES),
    ]
    coordinates = [
        (10, 179.99),
        (10.2, -179.9),
        (10.01, 180),
        (90, 45),
        (None, 3),
        (NAN, 3),
        (-40, 20),
    ]
    return [
        dict(zip(("latitude", "longitude"), rng.choice(coordinates)))
        | {
            "request_id": request_id,
            "station_id": rng.choice(_STATION_IDS),
            "wanted": rng.choice(measure_lists),
        }
        | {"start_date": rng.choice(dates), "end_date": rng.choice(dates)}
        for request_id in range(30)
    ]


def _generate_archive(rng: Random) -> list[dict]:
    rows = []
    for station_id, num_days in zip(
        _STATION_IDS, (300, 300, 90, 300, 90, 3, 45, 1, 40, 300)
    ):
        for day_offset in range(num_days):
            values = {name: round(rng.uniform(0, 30), 2) for name in DAILY_MEASURES}
            values["precipitation_sum"] = rng.choice(
                [0, 0, 1, 5, values["precipitation_sum"]]
            )
            values["wind_direction_mean"] = rng.choice(
                [0, 360, 11.25, 348.75, round(rng.uniform(0, 360), 2)]
            )
            values["air_pressure"] = (
                1009.13 if station_id == 3 else round(rng.gauss(1008, 3), 2)
            )
            if station_id == 4:
                values["temperature_mean"] = 2 * values["wind_speed_mean"]
            if station_id == 6:
                values |= {
                    "wind_speed_mean": 0.1,
                    "precipitation_sum": 0.7,
                    "ozone_mean": None,
                }
            pm_level = (
                70
                - values["wind_speed_mean"]
                - values["precipitation_sum"] / 2
                + rng.gauss(0, 6)
            )
            values["pm2_5_mean"] = (
                0
                if station_id == 2**40
                else rng.choice([round(pm_level, 2)] * 20 + [50, 240])
            )
            missing_values = {
                name: rng.choice([None, NAN])
                for name in values
                if num_days > 3 and rng.random() < 0.05
            }
            is_missing_day = num_days > 3 and (
                rng.random() < 0.15 or station_id == 1 and 60 < day_offset < 130
            )
            row = make_archive_row(
                date(2024, 1, 20) + day_offset * DAY,
                station_id=station_id,
                **values | missing_values,
            )
            rows += [row] * (0 if is_missing_day else rng.choice([1] * 9 + [3]))
    daily_rainfall = [0, 0.3, 0.1, 0, 0.1] * 60
    rows += [
        make_archive_row(
            date(2022, 1, 1) + n * DAY, station_id=77, precipitation_sum=mm
        )
        for n, mm in enumerate(daily_rainfall)
    ]
    return [*rows, make_archive_row("2023-02-01", station_id=9, pm2_5_mean=51)]


def _generate_reports(rng: Random) -> list[dict]:
    def generate_rule_entry() -> dict:
        options_by_field = {
            "description": ['Says "no",\nsløwly', "", None, 5, ["x"]],
            "count": [0, 7, -2, None, "7", 7.5, True, 10**30],
            "percentage": [0.1, 3, 1e-7, None, "3", {}],
        }
        return {
            name: rng.choice(options)
            for name, options in options_by_field.items()
            if rng.random() < 0.8
        }

    def generate_count() -> object:
        return rng.choice([0, 3, 12, -4, None, "5", 2.5, {}])

    file_names = [
        "qa_summary_weather_general.json",
        "qa_summary_air_quality.json",
        "qa_impact_report_vs_qa_summary.json",
    ]
    malformed_payloads = [
        None,
        "",
        " ",
        '{"A": {"count": 1}',
        '{"A": {}} x',
        "[1, 2]",
        "null",
        "7",
        "{}",
        '{"A": {}, "B": null}',
    ]
    rows = []
    for run_id in range(12):
        run_metadata = {
            "run_id": run_id,
            "station_id": run_id % 5 or run_id,
            "written_at": parse_local_time(f"2025-01-0{run_id % 4 + 1}"),
        }
        for file_name in file_names:
            rule_ids = rng.sample(
                ["W-NEG-1", "MISSING-1", "a.b", "ắc", "𝒳", "ｚ", ""], 4
            )
            rows.append(
                report(
                    file_name,
                    json.dumps(
                        {rule_id: generate_rule_entry() for rule_id in rule_ids},
                        indent=run_id,
                    ),
                    **run_metadata,
                )
            )
        impact_report = {
            "initial_state": rng.choice(
                [
                    None,
                    [],
                    {
                        "weather_rows": generate_count(),
                        "air_quality_rows": generate_count(),
                    },
                ]
            ),
            "cleaning_actions": {
                "cells_corrected_by_qa": rng.choice(
                    [5, {}, {"X (pm2.5=0)": generate_count()}]
                )
            },
            "fill_actions": {
                "cells_interpolated_linear": {
                    key: generate_count()
                    for key in rng.sample(["air", "air_quality", "x"], 2)
                }
            },
        }
        rows.append(
            report("qa_summary/qa_impact_report.json", impact_report, **run_metadata)
        )
        for file_name in (
            file_names[0],
            "qa_impact_report.json",
            "qa_summary/QA_SUMMARY.json",
        ):
            rows.append(
                report(
                    file_name,
                    malformed_payloads[run_id % len(malformed_payloads)],
                    **run_metadata,
                )
            )
    return rows


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "stations": _STATIONS,
        "weather_hourly": _generate_readings(
            rng, weather, WEATHER_MEASURES, [*_STATION_IDS[:-2], 9]
        ),
        "air_hourly": _generate_readings(rng, air, AIR_MEASURES, _STATION_IDS[1:]),
        "raw_files": _downloads(rng),
        "air_responses": _generate_responses(rng),
        "extract_requests": _generate_requests(rng),
        "daily_archive": _generate_archive(rng),
        "report_files": _generate_reports(rng),
        "holidays": _rows(
            "holiday_id holiday_name start_date end_date",
            (1, "Spring", date(2024, 2, 8), date(2024, 2, 14)),
            (2, "Spring", date(2024, 2, 13), date(2024, 2, 29)),
            (3, "Backwards", date(2024, 3, 11), date(2024, 3, 9)),
            (4, "Far off", date(2030, 1, 1), date(2030, 1, 1)),
        ),
        "custom_rules": _rows(
            "rule_id measure_name min_value max_value max_measure hour_from hour_to remedy",
            ("hot", "temp", None, 27, None, 22, 4, "blank"),
            ("Hot", "temp", NAN, 27.5, None, 3, None, "zero"),
            ("dust", "pm2_5", 0, NAN, "pm10", 6, 6, None),
            ("gust", "wspd", None, None, "pm10", None, None, "ZERO"),
            ("calm", "wspd", 1, None, "prcp", 20, 30, "ZERO"),
            ("damp", "humidity", 0, 100, None, None, None, "blank"),
        ),
    }
