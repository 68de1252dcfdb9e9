"""Data quality rules and the definitions of the weather and air-quality feeds, including their daily aggregations."""

from collections.abc import Iterable
from dataclasses import dataclass

from hazeline.functions.localtime import LOCAL_ZONE, local_hour
from hazeline.functions.measures import circular_mean, count_null_cells, quantile
from hazeline.functions.sql import any_of, literal
from hazeline.schema import AIR_MEASURES, WEATHER_MEASURES

MISSING_VALUE_RULE_ID = "MISSING-1"
NON_NUMERIC_RULE_ID = "DTYPE-1"
DUPLICATE_RULE_ID = "GEN-DUP-1"
MISSING_HOUR_RULE_ID = "GEN-GAP-1"
WRONG_OFFSET_RULE_ID = "GEN-TZ-1"

# Rules that apply to every feed.
GENERAL_RULES = {
    NON_NUMERIC_RULE_ID: "A measure holds text where a number belongs.",
    MISSING_VALUE_RULE_ID: "At least one measure has no value.",
    DUPLICATE_RULE_ID: "An earlier reading has the same station and time.",
    WRONG_OFFSET_RULE_ID: "The time is not given in the local offset.",
    MISSING_HOUR_RULE_ID: "A full hour of the year has no reading.",
}


@dataclass(frozen=True)
class Rule:
    """A SQL condition that flags a reading, and the measures to set to null (`blanks`) or 0 (`zeroes`) on a match.

    A condition that evaluates to null doesn't match, so a missing value never violates a limit.
    """

    rule_id: str
    description: str
    condition: str
    blanks: tuple[str, ...] = ()
    zeroes: tuple[str, ...] = ()


def any_negative(measures: Iterable[str]) -> str:
    """Return a SQL condition that is true if any of the measures is negative."""
    return any_of(f"{measure} < 0" for measure in measures)


def out_of_range(measure: str, limits: tuple[float, float]) -> str:
    """Return a SQL condition that is true if `measure` is outside the inclusive range `limits`."""
    low, high = limits
    return f"({measure} < {literal(low)} OR {measure} > {literal(high)})"


def during_hours(hour: str, first: int | str, last: int | str) -> str:
    """Return a SQL condition for `hour` being from `first` to `last` inclusive, wrapping midnight if `first > last`."""
    return f"if({first} <= {last}, {hour} >= {first} AND {hour} <= {last}, {hour} >= {first} OR {hour} <= {last})"


@dataclass(frozen=True)
class Limits:
    """Configurable thresholds for the standard rules. Out-of-range pressure is kept unless `repair_pres` is set."""

    temp: tuple[float, float] = (0, 45)
    wdir: tuple[float, float] = (0, 360)
    pres: tuple[float, float] = (950, 1050)
    repair_pres: bool = False
    night_hours: tuple[int, int] = (19, 5)
    night_uv: float = 0.1


STANDARD_LIMITS = Limits()


@dataclass(frozen=True)
class Feed:
    """A feed of hourly readings, defined by its source table, measures, quality rules and daily aggregations."""

    dataset: str
    table: str
    measures: tuple[str, ...]
    rules: tuple[Rule, ...]
    daily: dict[str, str]
    zone: str = LOCAL_ZONE

    def row_rules(self, from_text: bool = False) -> tuple[Rule, ...]:
        """Return the row-level rules: the feed-specific rules followed by the general ones.

        With `from_text`, readings must have a `text_cells` column counting the nulls caused by non-numeric text.
        """
        if not from_text:
            return (
                *self.rules,
                Rule(
                    MISSING_VALUE_RULE_ID,
                    GENERAL_RULES[MISSING_VALUE_RULE_ID],
                    f"{count_null_cells(self.measures)} > 0",
                ),
            )
        return (
            *self.rules,
            Rule(
                NON_NUMERIC_RULE_ID,
                GENERAL_RULES[NON_NUMERIC_RULE_ID],
                "text_cells > 0",
            ),
            Rule(
                MISSING_VALUE_RULE_ID,
                GENERAL_RULES[MISSING_VALUE_RULE_ID],
                f"{count_null_cells(self.measures)} > text_cells",
            ),
        )


def _build_range_rule(
    rule_id: str,
    label: str,
    measure: str,
    limits: tuple[float, float],
    repair: bool = True,
) -> Rule:
    description = f"{label} is outside {limits[0]:g} to {limits[1]:g}."
    return Rule(
        rule_id,
        description,
        out_of_range(measure, limits),
        blanks=(measure,) if repair else (),
    )


def build_weather_feed(
    limits: Limits = STANDARD_LIMITS, zone: str = LOCAL_ZONE
) -> Feed:
    """Build the weather feed definition for the given limits and time zone."""
    non_negative_measures = ("prcp", "wspd")
    rules = (
        Rule(
            "W-NEG-1",
            "Rain or wind speed is negative.",
            any_negative(non_negative_measures),
            blanks=non_negative_measures,
        ),
        _build_range_rule(
            "W-BOUND-3", "Pressure in hPa", "pres", limits.pres, limits.repair_pres
        ),
        _build_range_rule("W-BOUND-1", "Temperature in °C", "temp", limits.temp),
        _build_range_rule(
            "W-BOUND-2", "Wind direction in degrees", "wdir", limits.wdir
        ),
        Rule(
            "W-LOGIC-1",
            "The direction of still air is not 0.",
            "wspd = 0 AND NOT wdir <=> 0",
            zeroes=("wdir",),
        ),
    )
    daily_aggs = {
        "temperature_mean": "avg(temp)",
        "temperature_p50": quantile("temp", 0.5),
        "temperature_p95": quantile("temp", 0.95),
        "precipitation_sum": "coalesce(sum(prcp), 0D)",
        "wind_speed_mean": "avg(wspd)",
        "wind_direction_mean": circular_mean("wdir"),
        "air_pressure": "avg(pres)",
    }
    return Feed("weather", "weather_hourly", WEATHER_MEASURES, rules, daily_aggs, zone)


def build_air_feed(limits: Limits = STANDARD_LIMITS, zone: str = LOCAL_ZONE) -> Feed:
    """Build the air-quality feed definition for the given limits and time zone."""
    is_night = during_hours(local_hour(zone=zone), *limits.night_hours)
    has_night_uv = f"uv_index > {literal(limits.night_uv)} AND {is_night}"
    rules = (
        Rule(
            "AQ-NEG-1",
            "An air measure is negative.",
            any_negative(AIR_MEASURES),
            blanks=AIR_MEASURES,
        ),
        Rule(
            "AQ-LOGIC-1",
            "PM2.5 is above PM10, which includes it.",
            "pm2_5 > pm10",
            blanks=("pm10", "pm2_5"),
        ),
        Rule(
            "AQ-LOGIC-2",
            f"The UV index is above {limits.night_uv:g} at night.",
            has_night_uv,
            zeroes=("uv_index",),
        ),
    )
    daily_aggs = {
        "pm10_mean": "avg(pm10)",
        "pm10_p95": quantile("pm10", 0.95),
        "pm2_5_mean": "avg(pm2_5)",
        "pm2_5_p95": quantile("pm2_5", 0.95),
        "uv_index_max": "max(uv_index)",
        "ozone_mean": "avg(ozone)",
        "carbon_monoxide_mean": "avg(carbon_monoxide)",
    }
    return Feed("air_quality", "air_hourly", AIR_MEASURES, rules, daily_aggs, zone)


def build_feeds(
    limits: Limits = STANDARD_LIMITS, zone: str = LOCAL_ZONE
) -> tuple[Feed, Feed]:
    """Build the weather and air-quality feed definitions, in that order."""
    return build_weather_feed(limits, zone), build_air_feed(limits, zone)


FEEDS = build_feeds()
WEATHER, AIR = FEEDS
