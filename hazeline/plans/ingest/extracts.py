"""Delivering raw CSV files, cut from the weather store or unfolded from a service's responses."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.localtime import (
    MICROS_PER_HOUR,
    LOCAL_ZONE,
    local_date,
    time_text,
)
from hazeline.functions.sql import to_columns
from hazeline.operators.neighbours import (
    ORDER_BY_DISTANCE,
    find_nearest_reporting_stations,
)
from hazeline.operators.periods import join_periods
from hazeline.operators.repeats import deduplicate
from hazeline.rules import AIR, WEATHER
from hazeline.schema import DAY_KEY, STATION_KEY
from hazeline.session import run_concurrently
from hazeline.sources.exports import write_partitioned_csv, write_table
from hazeline.sources.responses import (
    NEWEST_FIRST,
    expand_responses,
    find_invalid_responses,
)
from hazeline.sources.tables import read_readings, read_table


def extract_weather_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Cut each request's station, local dates and measures out of the weather store, uncleaned.

    Writes CSV per request, in time order, to `extracts`. Measures that weren't asked for are left empty.
    """
    readings = read_readings(spark, data_dir, WEATHER).selectExpr(
        "*", f"{local_date(zone=zone)} AS obs_date"
    )
    requests = read_table(spark, data_dir, "extract_requests").selectExpr(
        "request_id",
        "station_id",
        "start_date",
        "end_date",
        *(
            f"wanted IS NULL OR array_contains(wanted, '{name}') AS wants_{name}"
            for name in WEATHER.measures
        ),
    )
    measures = (
        f"if(wants_{name}, {name}, NULL) AS {name}" for name in WEATHER.measures
    )
    paired = join_periods(readings, requests, STATION_KEY)
    stored = checkpointed(
        paired.selectExpr("request_id", "seq", "station_id", "obs_time", *measures)
    )
    extracted = stored.selectExpr("*", f"{time_text(zone=zone)} AS time_text")
    path = f"{resolve_job_dir(spark, output_dir, 'extract_weather_archive')}/extracts"
    write_partitioned_csv(
        extracted,
        path,
        "request_id",
        ["obs_time", "seq"],
        ["time_text AS time", *WEATHER.measures],
    )
    return extracted.select(
        "request_id", "seq", "station_id", "time_text", *WEATHER.measures
    )


def point_hourly_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    radius_km: float = 35,
    nearest: int = 4,
) -> DataFrame:
    """Deliver uncleaned hourly weather for each requested map point, farther stations standing in for gaps.

    A request draws on the `nearest` stations within the radius that have a full-hour reading in its period. Each
    measure is copied from the nearest of them that has it in that hour. Writes CSV per request to `extracts`.
    """
    on_the_hour = read_readings(spark, data_dir, WEATHER).filter(
        f"unix_micros(obs_time) % {MICROS_PER_HOUR} = 0"
    )
    readings = deduplicate(on_the_hour).selectExpr(
        "*", f"{local_date(zone=zone)} AS obs_date"
    )
    requests, stations = (
        read_table(spark, data_dir, name) for name in ("extract_requests", "stations")
    )
    # One of the period's nearest stations is also among the nearest on any day that it reports.
    sources = (
        find_nearest_reporting_stations(
            requests, readings.select(*DAY_KEY).distinct(), stations, radius_km, nearest
        )
        .groupBy("request_id", "station_id", "distance_km")
        .agg(*to_columns("min(obs_date) AS start_date", "max(obs_date) AS end_date"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY request_id {ORDER_BY_DISTANCE}) AS place",
        )
        .filter(f"place <= {nearest}")
    )
    measures = (
        f"min_by({name}, place) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in WEATHER.measures
    )
    hours = checkpointed(
        join_periods(readings, checkpointed(sources), STATION_KEY)
        .groupBy("request_id", "obs_time")
        .agg(
            *to_columns(
                "int(count(*)) AS station_count",
                "min_by(station_id, place) AS nearest_station",
                *measures,
            )
        )
    )
    path = f"{resolve_job_dir(spark, output_dir, 'point_hourly_weather')}/extracts"
    write_partitioned_csv(
        hours,
        path,
        "request_id",
        ["obs_time"],
        [f"{time_text(zone=zone)} AS time", *WEATHER.measures],
    )
    return hours


def expand_air_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Turn each valid air-quality response into one uncleaned reading per point of its time axis.

    Writes CSV per station to `readings`, and the responses that don't hold together to `invalid`. Where responses
    overlap the newest comes first in the file, so that loading it keeps the revised value.
    """
    folder = resolve_job_dir(spark, output_dir, "expand_air_responses")
    responses = read_table(spark, data_dir, "air_responses")

    def deliver() -> DataFrame:
        readings = checkpointed(expand_responses(responses)).selectExpr(
            "*", f"{time_text(zone=zone)} AS time_text"
        )
        columns = ["time_text AS time", *AIR.measures]
        write_partitioned_csv(
            readings,
            f"{folder}/readings",
            "station_id",
            ["obs_time", *NEWEST_FIRST],
            columns,
        )
        return readings.select(
            "response_id", "obs_time", "station_id", "time_text", *AIR.measures
        )

    delivered, _ = run_concurrently(
        spark,
        deliver,
        lambda: write_table(find_invalid_responses(responses), f"{folder}/invalid"),
    )
    return delivered


def invalid_air_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the air-quality responses that have to be fetched again, each with what is wrong with it."""
    return find_invalid_responses(read_table(spark, data_dir, "air_responses"))
