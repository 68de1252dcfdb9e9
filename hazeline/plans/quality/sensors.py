"""Detection of sensor faults that range checks alone miss."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.frames import join_aggregate
from hazeline.functions.measures import round_stable
from hazeline.functions.sql import any_of, to_columns, literal, inline_rows
from hazeline.operators.cleaning import select_valid_values
from hazeline.operators.repeats import deduplicate
from hazeline.operators.sequences import find_constant_runs, with_adjacent_values
from hazeline.plans.ingest.completion import join_air_with_responses
from hazeline.rules import (
    AIR,
    STANDARD_LIMITS,
    WEATHER,
    Feed,
    Limits,
    any_negative,
    out_of_range,
)
from hazeline.sources.tables import union_feed_results, read_readings

# Measures that should never be constant for long. Rain, wind and UV are excluded because they can stay at 0.
VOLATILE_MEASURES = {"weather": ("temp", "pres"), "air_quality": ("pm2_5", "ozone")}


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Find runs of at least `min_hours` in which a sensor reports a constant value."""

    def find_stuck_runs(readings: DataFrame, feed: Feed) -> DataFrame:
        return find_constant_runs(
            deduplicate(readings), VOLATILE_MEASURES[feed.dataset], min_hours
        )

    return (
        union_feed_results(spark, data_dir, find_stuck_runs)
        .drop("dataset")
        .withColumnRenamed("value", "stuck_value")
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, threshold: float = 5, max_gap_hours: int = 2
) -> DataFrame:
    """Find valid temperatures more than `threshold` degrees above or below both the previous and the next value."""
    values = select_valid_values(
        read_readings(spark, data_dir, WEATHER), WEATHER, "temp"
    )
    rise = round_stable("temp - greatest(previous_temp, next_temp)")
    fall = round_stable("least(previous_temp, next_temp) - temp")
    direction_expr = f"CASE WHEN {rise} > {literal(threshold)} THEN 'up' WHEN {fall} > {literal(threshold)} THEN 'down' END"
    return (
        with_adjacent_values(values, "temp", max_gap_hours)
        .selectExpr("*", f"{direction_expr} AS direction")
        .dropna()
    )


def frequent_fault_values(
    spark: SparkSession,
    data_dir: str,
    min_percent: float = 5,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Find likely logger error codes: values that make up at least `min_percent` of a measure's out-of-range values.

    Faults are rare and are partially aggregated before the shuffle, so exact counts add no extra cost.
    """
    valid_ranges = {"temp": limits.temp, "wdir": limits.wdir, "pres": limits.pres}

    def select_fault_values(readings: DataFrame, feed: Feed) -> DataFrame:
        fault_conditions = {
            name: (
                out_of_range(name, valid_ranges[name])
                if name in valid_ranges
                else any_negative([name])
            )
            for name in feed.measures
        }
        unpivot_expr = inline_rows(
            f"'{name}' AS measure_name, if({condition}, {name}, NULL) AS fault_value"
            for name, condition in fault_conditions.items()
        )
        return (
            readings.filter(any_of(fault_conditions.values()))
            .selectExpr(unpivot_expr)
            .filter("fault_value IS NOT NULL")
        )

    faults = union_feed_results(spark, data_dir, select_fault_values)
    counts = faults.groupBy("measure_name", "fault_value").agg(
        *to_columns("count(*) AS occurrences")
    )
    totals = counts.groupBy("measure_name").agg(
        *to_columns("sum(occurrences) AS fault_total")
    )
    is_frequent = f"100D * occurrences >= {literal(min_percent)} * fault_total"
    return join_aggregate(counts, totals, ["measure_name"]).filter(is_frequent)


def response_station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare air-quality service responses with each station's measurements, per measure, at matching timestamps.

    Both sides are cleaned, and the latest response is used. A positive `bias` means the service reports higher values.
    Review this before `upsert_air_responses` overwrites the measurements with the service's values.
    """
    joined = join_air_with_responses(spark, data_dir, "inner")
    unpivot_expr = inline_rows(
        f"'{name}' AS measure_name, {name} AS measured, service.{name} - {name} AS excess"
        for name in AIR.measures
    )
    return (
        joined.selectExpr("station_id", unpivot_expr)
        .filter("excess IS NOT NULL")
        .groupBy("station_id", "measure_name")
        .agg(
            *to_columns(
                "count(*) AS pairs",
                "avg(measured) AS station_mean",
                "avg(excess) AS bias",
                "avg(abs(excess)) AS mae",
                "sqrt(avg(excess * excess)) AS rmse",
            )
        )
    )
