"""Impute missing values in station air readings from an air-quality service."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir, materialize
from hazeline.frames import join_aggregate
from hazeline.functions.sql import to_columns, inline_rows
from hazeline.operators.cleaning import apply_rules, clean_readings
from hazeline.operators.repeats import deduplicate
from hazeline.rules import AIR
from hazeline.schema import READING_KEY, STATION_KEY
from hazeline.sources.exports import write_table
from hazeline.sources.responses import NEWEST_FIRST, expand_responses
from hazeline.sources.tables import read_readings, read_table


def join_air_with_responses(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Join cleaned air readings to the latest response's cleaned measures, nested in a `service` struct."""
    response_readings = expand_responses(read_table(spark, data_dir, "air_responses"))
    latest_readings = deduplicate(
        apply_rules(response_readings, AIR.rules), order=NEWEST_FIRST
    )
    service_df = latest_readings.selectExpr(
        *READING_KEY, f"struct({', '.join(AIR.measures)}) AS service"
    )
    return clean_readings(read_readings(spark, data_dir, AIR), AIR).join(
        service_df.hint("merge"), READING_KEY, how
    )


def fill_air_from_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the air-quality service against each station's sensors, and use it to impute missing values.

    A measure's `factor` is the station total divided by the service total over timestamps where both have a value, or
    1 if that ratio is undefined. Writes all readings to `completed`, with valid values unchanged and imputed measures
    listed in `filled`. Returns one row per imputed value.
    """
    joined = materialize(
        join_air_with_responses(spark, data_dir, "full").select(
            *READING_KEY, *AIR.measures, "service", "qa_flags"
        )
    )

    def calibration_exprs(name: str) -> list[str]:
        pair_filter = (
            f"FILTER (WHERE {name} IS NOT NULL AND service.{name} IS NOT NULL)"
        )
        ratio = (
            f"try_divide(sum({name}) {pair_filter}, sum(service.{name}) {pair_filter})"
        )
        return [
            f"count(*) {pair_filter} AS {name}_pairs",
            f"coalesce({ratio}, 1) AS {name}_factor",
        ]

    factors = joined.groupBy("station_id").agg(
        *to_columns(
            *(expr for name in AIR.measures for expr in calibration_exprs(name))
        )
    )
    fill_exprs = (
        f"if({name} IS NULL, service.{name} * {name}_factor, NULL) AS {name}_fill"
        for name in AIR.measures
    )
    calibrated = join_aggregate(joined, materialize(factors), STATION_KEY).selectExpr(
        "*", *fill_exprs
    )
    filled_names_sql = ", ".join(
        f"if({name}_fill IS NULL, NULL, '{name}')" for name in AIR.measures
    )
    value_exprs = (f"coalesce({name}, {name}_fill) AS {name}" for name in AIR.measures)
    imputed = calibrated.selectExpr(
        *READING_KEY,
        *value_exprs,
        "qa_flags",
        f"concat_ws('; ', {filled_names_sql}) AS filled",
    )
    path = f"{resolve_job_dir(spark, output_dir, 'fill_air_from_service')}/completed"
    write_table(
        imputed.filter("qa_flags IS NOT NULL OR filled != ''").fillna("", "qa_flags"),
        path,
    )
    unpivot_expr = inline_rows(
        f"""'{name}' AS measure_name, service.{name} AS service_value, {name}_pairs AS pair_count,
        {name}_factor AS factor, {name}_fill AS filled_value"""
        for name in AIR.measures
    )
    return (
        calibrated.filter("service IS NOT NULL")
        .selectExpr(*READING_KEY, unpivot_expr)
        .filter("filled_value IS NOT NULL")
    )
