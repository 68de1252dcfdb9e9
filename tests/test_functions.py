"""Edge-case tests for column expressions."""

from datetime import date

import pytest

from hazeline.functions import localtime
from hazeline.functions.csv_text import parse_number, parse_timestamp, split_fields
from hazeline.functions.flags import combine_flags, format_flags, pack_flags
from hazeline.functions.health import health_index
from hazeline.functions.measures import circular_mean, export_rounded, wind_sector
from hazeline.functions.sql import literal
from tests.rows import parse_local_time


def evaluate(spark, build_expr, inputs) -> list:
    return list(
        spark.range(1)
        .selectExpr(*(build_expr(literal(value)) for value in inputs))
        .first()
    )


def assert_maps(spark, build_expr, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, build_expr, expected))) == expected


def test_literals_round_trip_through_sql_parser(spark):
    inputs = [
        "it's",
        "back\\slash",
        "line\nbreak",
        "${spark.app.name}",
        0.1,
        -1e300,
        date(2024, 2, 29),
    ]
    assert evaluate(spark, str, inputs) == inputs


def test_export_rounding_scales_and_rounds_half_to_even(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.55,
        1.015: 1.01,
        0.1250000000001: 0.12,
        -2.675: -2.68,
        1e305: 1e305,
    }
    assert_maps(spark, export_rounded, expected)


def test_first_wind_sector_is_centred_on_north(spark):
    assert_maps(
        spark,
        wind_sector,
        {348.74: 15, 348.75: 0, 0: 0, 360: 0, 11.24: 0, 11.25: 1, -22.5: 15},
    )


@pytest.mark.parametrize(
    ("directions", "expected"),
    [
        ("350, 10", 0),
        ("90, NULL, 180", 135),
        ("360", 0),
        ("0, 180", None),
        ("NULL", None),
    ],
)
def test_circular_mean(spark, directions, expected):
    df = spark.range(1).selectExpr(
        f"explode(CAST(array({directions}) AS ARRAY<DOUBLE>)) AS wdir"
    )
    assert df.selectExpr(circular_mean("wdir")).first()[0] == expected


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {"1.5": 1.5, "+.5": 0.5, "5.": 5, "-1E2": -100, "1e-999": 0}
    invalid = dict.fromkeys(
        [
            "1d",
            "2f",
            "inf",
            "NaN",
            "1e999",
            "0x1F",
            "12,5",
            "1.2.3",
            ".",
            "e5",
            "1\t",
            "1\r",
            "",
        ]
    )
    assert_maps(spark, parse_number, valid | invalid)


def test_parse_timestamp_defaults_to_utc(spark):
    midnight = int(parse_local_time("2024-01-02 00:00").timestamp())
    valid = [
        "2024-01-01 17:00:00",
        "2024-01-01T17:00:00Z",
        "2024-01-02 00:00:00+07:00",
        "2024-01-01 13:30:00-03:30",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-1-1",
        "",
    ]
    expected = dict.fromkeys(valid, midnight) | dict.fromkeys(invalid)
    assert_maps(spark, lambda text: f"unix_seconds({parse_timestamp(text)})", expected)


def test_split_fields_handles_quoted_fields(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        ',"1,5","say ""hi""",""': ["", "1,5", 'say "hi"', ""],
        '5" nail,"open, end': ['5" nail', "open, end"],
        '"' + 'ab""' * 20_000 + '"': ['ab"' * 20_000],
    }
    assert_maps(spark, split_fields, expected)


@pytest.mark.parametrize(
    ("zone", "text"),
    [
        ("+07:00", "2024-11-03 13:30:00+07:00"),
        ("-00:30", "2024-11-03 06:00:00-00:30"),
        ("America/New_York", "2024-11-03 01:30:00-05:00"),
        ("Pacific/Marquesas", "2024-11-02 21:00:00-09:30"),
    ],
)
def test_local_time_uses_given_time_zone(spark, zone, text):
    df = spark.range(1).selectExpr("TIMESTAMP '2024-11-03 06:30:00.9Z' AS obs_time")
    exprs = (
        build_expr(zone=zone)
        for build_expr in (
            localtime.time_text,
            localtime.local_date,
            localtime.local_hour,
        )
    )
    assert tuple(df.selectExpr(*exprs).first()) == (
        text,
        date.fromisoformat(text[:10]),
        int(text[11:13]),
    )


def test_year_hours_covers_local_calendar_year():
    assert len(localtime.year_hours(2024)) == 8784
    assert len(localtime.year_hours(2023, "Europe/Lisbon")) == 8760
    assert (
        localtime.year_hours(2024).start
        == parse_local_time("2024-01-01 00:00").timestamp()
    )


def test_flags_are_formatted_in_rule_order_or_sorted(spark):
    mask = pack_flags(["true", "NULL", "true"])
    rule_ids = ["W-2", "X-1", "A-1"]
    exprs = (
        format_flags(mask, rule_ids),
        format_flags(mask, rule_ids, sort=True),
        combine_flags("'W-2; A-1'", "NULL", "''", "'A-1'"),
    )
    assert tuple(spark.range(1).selectExpr(*exprs).first()) == (
        "W-2; A-1",
        "A-1; W-2",
        "A-1; W-2",
    )


def test_pack_flags_rejects_too_many_rules():
    with pytest.raises(ValueError, match="at most 63"):
        pack_flags(["true"] * 64)


def test_health_index_is_max_of_pollutant_subindices(spark):
    cases = {(9.09, None): 50, (9.1, 10.0): 51, (35.9, 54.0): 102, (5.0, 255.0): 151}
    cases |= {(400.0, -1.0): 649, (-1.0, None): None}
    daily_df = spark.createDataFrame(list(cases), "pm2_5_mean DOUBLE, pm10_mean DOUBLE")
    assert [row[0] for row in daily_df.selectExpr(health_index()).collect()] == list(
        cases.values()
    )
