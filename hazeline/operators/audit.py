"""Data quality metrics: counts of rule violations and of the changes made by cleaning.

The counters are aggregated as part of the daily rollup, so the tables and all their reports need only one pass over the
readings. Spark prunes the aggregates that a particular report doesn't use.
"""

import re
from dataclasses import replace

from pyspark.sql import DataFrame

from hazeline.frames import union_all
from hazeline.functions.flags import has_flag
from hazeline.functions.localtime import REPORT_YEAR, hour_index, year_hours
from hazeline.functions.measures import count_null_cells, percentage
from hazeline.functions.sql import any_of, to_columns, literal, inline_rows
from hazeline.operators.cleaning import clean_readings, get_applicable_rules
from hazeline.operators.rollups import compute_daily_statistics
from hazeline.rules import GENERAL_RULES, MISSING_HOUR_RULE_ID, DUPLICATE_RULE_ID, Feed
from hazeline.schema import DAILY_MEASURES

_SIDE_COUNTERS = (
    "rows",
    "nan_cells",
    "duplicates",
    "rows_hourly",
    "nullified",
    "corrected",
    "interpolated",
)


def _hit_count_column(rule_id: str) -> str:
    return f"hits {rule_id}"


def _clean_with_counters(
    readings: DataFrame, feed: Feed, year: int = REPORT_YEAR
) -> tuple[DataFrame, list[str]]:
    """Return cleaned readings with counters that include dropped duplicates, and the aggregates that roll them up."""
    rules = get_applicable_rules(readings, feed)
    rule_flags = {
        rule: has_flag("flag_bits", position) for position, rule in enumerate(rules)
    }
    dedup_aggs = {
        "received": "count(*)",
        "missing_received": "sum(missing_cells)",
        **{
            f"`{_hit_count_column(rule.rule_id)}`": f"count_if({flag})"
            for rule, flag in rule_flags.items()
        },
    }
    with_null_counts_df = readings.selectExpr(
        "*", f"{count_null_cells(feed.measures)} AS missing_cells"
    )
    clean_df = clean_readings(
        with_null_counts_df,
        feed,
        [f"{aggregate} AS {name}" for name, aggregate in dedup_aggs.items()],
    )
    return clean_df, [
        *(f"sum({name}) AS {name}" for name in dedup_aggs),
        f"sum({count_null_cells(feed.measures)}) AS missing_kept",
        f"count_if({any_of(flag for rule, flag in rule_flags.items() if rule.zeroes)}) AS corrected",
        f"count({hour_index('obs_time', year_hours(year, feed.zone))}) AS covered_hours",
    ]


def audit_by_day(readings: DataFrame, feed: Feed, year: int = REPORT_YEAR) -> DataFrame:
    """Compute daily statistics of the cleaned readings, with the counters for `rule_summary` and `impact_table`."""
    clean_df, counter_aggs = _clean_with_counters(readings, feed, year)
    return compute_daily_statistics(clean_df, feed, counter_aggs)


def replace_quantiles_with_means(feed: Feed) -> Feed:
    """Return the feed with each daily quantile replaced by the mean, which is null on the same days but needs no sort.

    Intended for audits that count the daily table's cells without outputting the table itself.
    """
    return replace(
        feed,
        daily={
            name: feed.daily[re.sub(r"_p\d+$", "_mean", name)] for name in feed.daily
        },
    )


def audit_by_station(
    readings: DataFrame, feed: Feed, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate the audit counters per station, for callers that don't need daily statistics."""
    clean_df, counter_aggs = _clean_with_counters(readings, feed, year)
    return clean_df.groupBy("station_id").agg(
        *to_columns("count(*) AS readings", *counter_aggs)
    )


def rule_summary(audit_df: DataFrame, feed: Feed, year: int = REPORT_YEAR) -> DataFrame:
    """Return the hit count per station and rule, including zeros, and its percentage of all rows received.

    Missing hours have no rows, so their percentage can exceed 100. UTC offsets are checked after conversion to local
    time, so that check never fails here.
    """
    rules = [("specific", rule.rule_id, rule.description) for rule in feed.rules]
    rules += [
        ("general", rule_id, description)
        for rule_id, description in GENERAL_RULES.items()
    ]
    audit_columns = audit_df.columns
    hit_exprs = {
        rule_id: (
            f"sum(`{_hit_count_column(rule_id)}`)"
            if _hit_count_column(rule_id) in audit_columns
            else "0L"
        )
        for _, rule_id, _ in rules
    }
    hit_exprs[DUPLICATE_RULE_ID] = "sum(received - readings)"
    hit_exprs[MISSING_HOUR_RULE_ID] = (
        f"{len(year_hours(year, feed.zone))} - sum(covered_hours)"
    )
    station_totals_df = audit_df.groupBy("station_id").agg(
        *to_columns(
            "sum(received) AS received",
            *(f"{hit_expr} AS `{rule_id}`" for rule_id, hit_expr in hit_exprs.items()),
        )
    )
    unpivot_expr = inline_rows(
        f"""{literal(rule_id)} AS rule_id, '{group}' AS rule_group, {literal(description)} AS description,
        `{rule_id}` AS hit_count, {percentage(f"`{rule_id}`", "received")} AS percentage"""
        for group, rule_id, description in rules
    )
    return station_totals_df.selectExpr(
        "station_id", f"{literal(feed.dataset)} AS dataset", unpivot_expr
    )


def impact_table(
    weather_days: DataFrame, air_days: DataFrame, daily: DataFrame
) -> DataFrame:
    """Summarize the effect of cleaning and gap filling per station.

    Takes the `audit_by_day` output of both feeds and their `merge_days` result. `nullified` is the net change in null
    cells, so dropping incomplete duplicates can make it negative.
    """

    def select_cleaning_metrics(audit_df: DataFrame, prefix: str) -> DataFrame:
        return audit_df.selectExpr(
            "station_id",
            f"received AS {prefix}_rows",
            f"missing_received AS {prefix}_nan_cells",
            f"received - readings AS {prefix}_duplicates",
            f"readings AS {prefix}_rows_hourly",
            f"missing_kept - missing_received AS {prefix}_nullified",
            f"corrected AS {prefix}_corrected",
        )

    fill_metrics_df = daily.selectExpr(
        "station_id",
        "weather_filled AS weather_interpolated",
        "air_filled AS air_interpolated",
        f"{count_null_cells(DAILY_MEASURES)} AS still_missing",
    )
    counter_columns = (
        f"{prefix}_{counter}"
        for counter in _SIDE_COUNTERS
        for prefix in ("weather", "air")
    )
    metrics_df = union_all(
        [
            select_cleaning_metrics(weather_days, "weather"),
            select_cleaning_metrics(air_days, "air"),
            fill_metrics_df,
        ]
    )
    return metrics_df.groupBy("station_id").agg(
        *to_columns(
            *(f"coalesce(sum({name}), 0L) AS {name}" for name in counter_columns),
            "count(weather_interpolated) AS daily_rows",
            # A day without precipitation readings already sums to 0, so there is nothing to fill.
            "0L AS precipitation_filled_zero",
            "count(still_missing) AS total_rows",
            f"{len(('time', *DAILY_MEASURES, 'qa_flags'))}L AS total_columns",
            "sum(still_missing) AS remaining_nan_cells",
        )
    )
