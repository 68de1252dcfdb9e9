"""Jobs that flag and clean the stored hourly readings."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir, write_text_file
from hazeline.functions.localtime import LOCAL_ZONE, local_month
from hazeline.functions.sql import to_columns
from hazeline.operators.cleaning import clean_readings, flag_readings, repair_expr
from hazeline.operators.custom_rules import find_invalid_cells, find_unknown_measures
from hazeline.operators.repeats import compare_duplicates
from hazeline.rules import (
    FEEDS,
    STANDARD_LIMITS,
    Feed,
    Limits,
    build_air_feed,
    build_weather_feed,
)
from hazeline.schema import READING_KEY
from hazeline.sources.commits import AppendTable
from hazeline.sources.exports import write_csv
from hazeline.sources.tables import union_feed_results, read_readings, read_table

TIGHTER_LIMITS = Limits(temp=(18, 38), pres=(980, 1040), repair_pres=True)


def _load_flagged_readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    flagged = flag_readings(read_readings(spark, data_dir, feed), feed)
    return flagged.select("seq", *READING_KEY, *feed.measures, "qa_flags")


def _load_clean_readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    cleaned = clean_readings(read_readings(spark, data_dir, feed), feed)
    return cleaned.select(*READING_KEY, "seq", *feed.measures, "qa_flags")


def flag_weather_readings(
    spark: SparkSession, data_dir: str, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Flag each weather reading with the rules it violates, without dropping rows or repairing values."""
    return _load_flagged_readings(spark, data_dir, build_weather_feed(limits))


def flag_air_readings(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = STANDARD_LIMITS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Flag each air-quality reading with the rules it violates, without dropping rows or repairing values."""
    return _load_flagged_readings(spark, data_dir, build_air_feed(limits, zone))


def clean_weather_readings(
    spark: SparkSession, data_dir: str, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Deduplicate weather readings by station and time, keeping the first, then repair values and flag each change."""
    return _load_clean_readings(spark, data_dir, build_weather_feed(limits))


def clean_air_readings(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = STANDARD_LIMITS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Deduplicate air readings by station and time, keeping the first, then repair values and flag each change."""
    return _load_clean_readings(spark, data_dir, build_air_feed(limits, zone))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings, whether their values conflict, and what is lost by keeping only the first."""
    return union_feed_results(
        spark,
        data_dir,
        lambda readings, feed: compare_duplicates(readings, feed.measures),
    )


def apply_custom_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user-defined rules to both feeds and list the invalid cells with their values before and after repair.

    Rules that reference an unknown measure are reported in `unknown_measures`.
    """
    rules = read_table(spark, data_dir, "custom_rules")
    write_csv(
        find_unknown_measures(rules, FEEDS),
        f"{resolve_job_dir(spark, output_dir, 'apply_custom_rules')}/unknown_measures",
    )
    return union_feed_results(
        spark,
        data_dir,
        lambda readings, feed: find_invalid_cells(readings, rules, feed),
    )


def reprocess_with_new_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = TIGHTER_LIMITS,
    old_limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Reprocess the weather history with new limits and compare old and new temperature and pressure per station-month.

    Each run appends a version `readings/commit=<n>` and writes its settings to `settings/<n>.json`. Earlier versions
    are retained.
    """
    job_dir = resolve_job_dir(spark, output_dir, "reprocess_with_new_limits")
    feed = build_weather_feed(limits)
    old_feed = build_weather_feed(old_limits)
    compared_measures = ("temp", "pres")
    old_value_exprs = (
        f"{repair_expr(name, old_feed.rules)} AS {name}_old"
        for name in compared_measures
    )
    cleaned = clean_readings(
        read_readings(spark, data_dir, feed).selectExpr("*", *old_value_exprs), feed
    )
    reprocessed = cleaned.drop("received_at", "local_day", "flag_bits")

    versioned_table = AppendTable(spark, f"{job_dir}/readings", reprocessed.schema)
    version = versioned_table.next_commit()
    settings = {
        "limits": asdict(limits),
        "rules": list(map(asdict, feed.rules)),
        "old_limits": asdict(old_limits),
    }
    write_text_file(
        spark,
        f"{job_dir}/settings/{version}.json",
        json.dumps(settings, ensure_ascii=False, indent=2),
    )
    by_month = versioned_table.append(reprocessed, version).groupBy(
        "station_id", *to_columns(f"{local_month()} AS month_start")
    )
    return by_month.agg(
        *to_columns(
            "count(*) AS readings",
            *(
                f"count_if({name}_old IS NOT NULL AND {name} IS NULL) AS {name}_blanked"
                for name in compared_measures
            ),
            "avg(temp_old) AS temp_mean_old",
            "avg(temp) AS temp_mean_new",
            "avg(pres_old) AS pres_mean_old",
            "avg(pres) AS pres_mean_new",
        )
    )
