"""Flag and repair hourly readings. All rules in a rule set are evaluated in a single projection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.flags import format_flags, pack_flags
from hazeline.functions.sql import any_of
from hazeline.operators.repeats import deduplicate, deduplicate_by_day, mark_duplicates
from hazeline.rules import GENERAL_RULES, DUPLICATE_RULE_ID, Feed, Rule
from hazeline.schema import READING_KEY


def rule_ids(rules: Sequence[Rule]) -> list[str]:
    """Return the rule ids in the order of their bits in `flag_bits`."""
    return [rule.rule_id for rule in rules]


def get_applicable_rules(readings: DataFrame, feed: Feed) -> tuple[Rule, ...]:
    """Return the feed's row-level rules, which depend on whether the readings are stored or parsed from raw text."""
    return feed.row_rules(from_text="text_cells" in readings.columns)


def arrival_order_columns(readings: DataFrame) -> tuple[str, ...]:
    """Return the columns that define arrival order: `seq` for stored readings, otherwise file id and line number."""
    return ("seq",) if "seq" in readings.columns else ("file_id", "line_no")


def repair_expr(measure: str, rules: Sequence[Rule]) -> str:
    """Build the SQL expression that repairs a measure.

    Rules are evaluated against the original values, and setting to 0 takes precedence over setting to null.
    """
    zero_condition = any_of(rule.condition for rule in rules if measure in rule.zeroes)
    null_condition = any_of(rule.condition for rule in rules if measure in rule.blanks)
    return f"CASE WHEN {zero_condition} THEN 0D WHEN {null_condition} THEN NULL ELSE {measure} END"


def apply_rules(readings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Repair each reading and record its rule violations in `flag_bits`. Also supports streaming DataFrames."""
    affected_measures = {
        measure for rule in rules for measure in (*rule.blanks, *rule.zeroes)
    }
    columns = (
        f"{repair_expr(name, rules)} AS {name}" if name in affected_measures else name
        for name in readings.columns
    )
    return readings.selectExpr(
        *columns, f"{pack_flags([rule.condition for rule in rules])} AS flag_bits"
    )


def flag_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Record each stored reading's rule violations in `flag_bits` and `qa_flags`, leaving its values unchanged."""
    rules = (
        *feed.row_rules(),
        Rule(DUPLICATE_RULE_ID, GENERAL_RULES[DUPLICATE_RULE_ID], "seq > kept_seq"),
    )
    flagged_df = mark_duplicates(readings).selectExpr(
        "*", f"{pack_flags([rule.condition for rule in rules])} AS flag_bits"
    )
    return flagged_df.drop("kept_seq").selectExpr(
        "*", f"{format_flags('flag_bits', rule_ids(rules))} AS qa_flags"
    )


def clean_readings(
    readings: DataFrame,
    feed: Feed,
    extra_aggs: Sequence[str] = (),
    keys: Sequence[str] = READING_KEY,
    days: DataFrame | None = None,
) -> DataFrame:
    """Repair the readings and keep the first per station and time, adding `local_day`, `flag_bits` and `qa_flags`.

    Repairs are applied before the shuffle, so a job that selects one measure shuffles only that measure. `extra_aggs`
    are aliased aggregates over all repaired rows for a key, including duplicates. `keys` and `days` are passed to
    `deduplicate_by_day`.
    """
    rules = get_applicable_rules(readings, feed)
    deduplicated_df = deduplicate_by_day(
        apply_rules(readings, rules),
        feed.zone,
        keys,
        arrival_order_columns(readings),
        extra_aggs,
        days,
    )
    return deduplicated_df.selectExpr(
        "*", f"{format_flags('flag_bits', rule_ids(rules))} AS qa_flags"
    )


def select_valid_values(readings: DataFrame, feed: Feed, measure: str) -> DataFrame:
    """Return station, time and value for the rows where `measure` is non-null after repair and deduplication."""
    repaired_df = readings.selectExpr(
        "station_id",
        "obs_time",
        "seq",
        f"{repair_expr(measure, feed.rules)} AS {measure}",
    )
    return deduplicate(repaired_df).filter(f"{measure} IS NOT NULL").drop("seq")
