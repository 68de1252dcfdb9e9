"""Absent periods and missing values of daily and coarser series.

These operators take one row per key and period, so a key's window is as long as its calendar at most, however many
readings lie behind it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import array_of
from hazeline.schema import STATION_KEY

# Per step: how many of them lie between two periods, and how to advance a period by some.
_STEP_EXPRS = {
    "day": ("datediff({later}, {period})", "date_add({period}, {steps})"),
    "week": ("datediff({later}, {period}) DIV 7", "date_add({period}, 7 * {steps})"),
    "month": ("months_between({later}, {period})", "add_months({period}, {steps})"),
}


def densify(
    rows: DataFrame,
    period: str = "obs_date",
    step: str = "day",
    defaults: dict[str, str] | None = None,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Add a row for every absent day, week or month between a key's first and last.

    New rows hold the `defaults` expressions and otherwise null. Each row emits the periods up to its successor, so
    no calendar is joined and the input is computed once.
    """
    distance, advance = _STEP_EXPRS[step]
    successor = (
        f"lead({period}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {period})"
    )

    def column(name: str) -> str:
        if name in keys:
            return name
        if name == period:
            return f"{advance.format(period=period, steps='steps_on')} AS {period}"
        return (
            f"if(steps_on = 0, {name}, {(defaults or {}).get(name, 'NULL')}) AS {name}"
        )

    return (
        rows.selectExpr(
            "*",
            f"int(coalesce({distance.format(later=successor, period=period)}, 1)) AS steps_to_next",
        )
        .selectExpr("*", "explode(sequence(0, steps_to_next - 1)) AS steps_on")
        .selectExpr(*map(column, rows.columns))
    )


def _with_anchors(
    days: DataFrame, measures: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add what lies `_before` and `_after` each day, itself included.

    That is each measure's nearest known value, that value's `<measure>_day`, and the date at the series' `edge`. Both
    sides are running windows, one of them descending: a frame that reaches to the end is rescanned for each row.
    """
    anchors = []
    for side, direction in (("before", "ASC"), ("after", "DESC")):
        so_far = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY obs_date {direction} ROWS UNBOUNDED PRECEDING)"
        anchors.append(f"first(obs_date) {so_far} AS edge_{side}")
        for name in measures:
            anchors += [
                f"last({column}, true) {so_far} AS {column}_{side}"
                for column in (name, f"{name}_day")
            ]
    dated = days.selectExpr(
        "*", *(f"if({name} IS NULL, NULL, obs_date) AS {name}_day" for name in measures)
    )
    return dated.selectExpr("*", *anchors)


def _interpolation_expr(name: str) -> str:
    """The line between both anchors, or else the one there is. A known day is its own anchor."""
    share = f"try_divide(datediff(obs_date, {name}_day_before), datediff({name}_day_after, {name}_day_before))"
    return f"coalesce({name}_before + ({name}_after - {name}_before) * {share}, {name}_before, {name}_after)"


def interpolate(
    days: DataFrame, measures: Sequence[str], keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Fill nulls on the straight line between the nearest known days, and at the edges with the nearest value.

    `filled_cells` counts what was filled in each row. Known values never change, a measure without any value stays
    null, and a wind direction is treated as a plain number: 350, null, 10 gives 180.
    """
    was_filled = (
        f"int({name} IS NULL AND coalesce({name}_before, {name}_after) IS NOT NULL)"
        for name in measures
    )
    return _with_anchors(days, measures, keys).selectExpr(
        *(
            f"{_interpolation_expr(name)} AS {name}" if name in measures else name
            for name in days.columns
        ),
        f"{' + '.join(was_filled)} AS filled_cells",
    )


def fill_gaps_with_audit(
    calendar: DataFrame,
    measures: Sequence[str],
    zero_filled: Sequence[str],
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Fill a gap-free calendar like `interpolate`, but the `zero_filled` measures with 0, and say how.

    The array `fills` holds each filled cell's `measure_name`, `filled_value`, `method` and `gap_days`.
    """

    def value(name: str) -> str:
        return (
            f"coalesce({name}, 0D)"
            if name in zero_filled
            else _interpolation_expr(name)
        )

    def record(name: str) -> str:
        method = f"if({name}_after IS NULL, 'forward', if({name}_before IS NULL, 'backward', 'linear'))"
        gap_start = f"nvl({name}_day_before + 1, edge_before)"
        gap_end = f"nvl({name}_day_after - 1, edge_after)"
        return f"""if({name} IS NULL AND {value(name)} IS NOT NULL, struct(
            '{name}' AS measure_name,
            {value(name)} AS filled_value,
            {"'zero'" if name in zero_filled else method} AS method,
            datediff({gap_end}, {gap_start}) + 1 AS gap_days
        ), NULL)"""

    return _with_anchors(calendar, measures, keys).selectExpr(
        *(
            f"{value(name)} AS {name}" if name in measures else name
            for name in calendar.columns
        ),
        f"array_compact({array_of(map(record, measures))}) AS fills",
    )
