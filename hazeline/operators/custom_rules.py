"""User-defined validation rules, stored in a table rather than in code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import union_all
from hazeline.functions.flags import pack_flags, join_sorted_distinct
from hazeline.functions.localtime import local_hour
from hazeline.functions.measures import nan_to_null
from hazeline.functions.sql import array_of, to_columns, literal, inline_rows
from hazeline.operators.cleaning import repair_expr
from hazeline.operators.repeats import deduplicate_by_day
from hazeline.rules import Feed, Rule, during_hours
from hazeline.schema import READING_KEY


def rule_hits(readings: DataFrame, rules: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per reading and violated custom rule, with its `measure_name`, `value` and `remedy`.

    Values are joined to the rules on measure and hour, so the rules table can be arbitrarily large.
    """
    measure_names = array_of(map(literal, feed.measures))
    hourly_rules = (
        rules.selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter(
            f"hour_from IS NULL OR hour_to IS NULL OR {during_hours('hour', 'hour_from', 'hour_to')}"
        )
        .selectExpr(
            "rule_id",
            "measure_name",
            "remedy",
            "hour",
            f"int(array_position({measure_names}, measure_name)) - 1 AS measure_no",
            f"int(array_position({measure_names}, max_measure)) - 1 AS ceiling_no",
            f"{nan_to_null('min_value')} AS min_value",
            f"{nan_to_null('max_value')} AS max_value",
        )
    )
    packed_readings = readings.selectExpr(
        "seq",
        "station_id",
        "obs_time",
        f"{local_hour(zone=feed.zone)} AS hour",
        f"{array_of(feed.measures)} AS cells",
    )
    return (
        packed_readings.selectExpr("*", "posexplode(cells) AS (measure_no, value)")
        .join(hourly_rules, ["measure_no", "hour"])
        .filter(
            "value < min_value OR value > max_value OR value > get(cells, ceiling_no)"
        )
        .select("seq", *READING_KEY, "rule_id", "measure_name", "value", "remedy")
    )


def find_invalid_cells(readings: DataFrame, rules: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per cell that violates a custom rule, with `rule_ids`, `old_value` and repaired `new_value`."""
    new_value_expr = "CASE WHEN bool_or(remedy = 'zero') THEN 0D WHEN bool_or(remedy = 'blank') THEN NULL ELSE min(value) END"
    return (
        rule_hits(readings, rules, feed)
        .groupBy("seq", "measure_name", "station_id", "obs_time")
        .agg(
            *to_columns(
                f"{join_sorted_distinct('collect_list(rule_id)')} AS rule_ids",
                "min(value) AS old_value",
                f"{new_value_expr} AS new_value",
            )
        )
    )


def clean_with_rules(readings: DataFrame, rules: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate to the first reading per station and time, and apply both the feed's rules and the custom rules.

    All rules are evaluated on the original values, and zeroing takes precedence over nulling across both rule sets.
    `flag_bits` holds the feed's flags. The `custom_flags` array holds the violated custom rule ids, or is null if none.
    """
    remedy_aggs = (
        f"collect_set(measure_name) FILTER (WHERE remedy = '{remedy}') AS to_{remedy}"
        for remedy in ("blank", "zero")
    )
    grouped_violations = rule_hits(readings.dropna(subset="seq"), rules, feed).groupBy(
        "seq", *READING_KEY
    )
    violations = grouped_violations.agg(
        *to_columns("collect_set(rule_id) AS custom_flags", *remedy_aggs)
    )
    result_fields = ("custom_flags", "to_blank", "to_zero")
    rule_results = materialize(
        violations.selectExpr(
            *READING_KEY, f"struct(seq, {', '.join(result_fields)}) AS verdict"
        )
    )
    # Match rule results to readings in the deduplication shuffle. Result rows have a null `seq`, so never rank first.
    combined = union_all([readings.drop("received_at"), rule_results])
    deduplicated = deduplicate_by_day(
        combined, feed.zone, tallies=["min(verdict) AS earliest"]
    )
    result_exprs = (
        f"if(earliest.seq = seq, earliest.{name}, NULL) AS {name}"
        for name in result_fields
    )
    repair_rules = [
        Rule("", "", f"array_contains(to_blank, '{name}')", blanks=(name,))
        for name in feed.measures
    ]
    repair_rules += [
        Rule("", "", f"array_contains(to_zero, '{name}')", zeroes=(name,))
        for name in feed.measures
    ]
    return deduplicated.selectExpr("*", *result_exprs).selectExpr(
        *READING_KEY,
        "local_day",
        *(
            f"{repair_expr(name, [*feed.rules, *repair_rules])} AS {name}"
            for name in feed.measures
        ),
        f"{pack_flags([rule.condition for rule in feed.row_rules()])} AS flag_bits",
        "custom_flags",
    )


def describe_rules(rules: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the `rule_id`, `dataset` and `description` of each rule whose measure belongs to one of the feeds."""
    dataset_cases = " ".join(
        f"WHEN measure_name IN ({', '.join(map(literal, feed.measures))}) THEN '{feed.dataset}'"
        for feed in feeds
    )
    limits_expr = f"""concat_ws(' or ', 'below ' || {nan_to_null("min_value")}, 'above ' || {nan_to_null("max_value")},
        'above ' || max_measure)"""
    hours_expr = "' from ' || hour_from || ':00 to ' || hour_to || ':59'"
    violation_expr = f"coalesce(' is ' || nullif({limits_expr}, ''), ' has no limit')"
    description_expr = (
        f"concat(measure_name, {violation_expr}, coalesce({hours_expr}, ''), '.')"
    )
    return rules.selectExpr(
        "rule_id",
        f"CASE {dataset_cases} END AS dataset",
        f"{description_expr} AS description",
    ).dropna()


def find_unknown_measures(rules: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Find unresolvable names in rules: a `measure_name` not in any feed, or a `max_measure` not in the same feed."""
    feed_measure_cases = " ".join(
        f"WHEN array_contains({measure_names}, measure_name) THEN {measure_names}"
        for measure_names in (array_of(map(literal, feed.measures)) for feed in feeds)
    )
    unpivot_expr = inline_rows(
        f"'{name}' AS rule_column, {name} AS unknown_name"
        for name in ("measure_name", "max_measure")
    )
    return (
        rules.selectExpr(
            "rule_id",
            f"CASE {feed_measure_cases} ELSE array() END AS known",
            unpivot_expr,
        )
        .filter("NOT array_contains(known, unknown_name)")
        .drop("known")
    )
