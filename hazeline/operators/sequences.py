"""Time-series operators over each station's readings.

None of them sorts a station's full history in a single task. They either partition by station and day and then handle
the day boundaries, or pre-aggregate to at most one row per hour. The input has one row per station and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.frames import union_all
from hazeline.functions.localtime import hours_between, add_hours, time_bucket
from hazeline.functions.sql import to_columns, inline_rows

_BLOCK_HOURS = 24
_OWN_BLOCK_SQL = time_bucket("obs_time", _BLOCK_HOURS)
_BLOCK_WINDOW = "OVER (PARTITION BY station_id, block ORDER BY obs_time)"


def _replicate_to_blocks(
    readings: DataFrame, hours_back: int, hours_ahead: int
) -> DataFrame:
    """Replicate each reading to every time `block` from `hours_back` before it to `hours_ahead` after it."""
    first_block, last_block = (
        time_bucket(add_hours("obs_time", hours), _BLOCK_HOURS)
        for hours in (-hours_back, hours_ahead)
    )
    return readings.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )


def with_adjacent_values(
    readings: DataFrame, measure: str, tolerance_hours: int
) -> DataFrame:
    """Add the lag and lead values as `previous_<measure>` and `next_<measure>`, or null beyond `tolerance_hours`."""

    def adjacent_value_expr(window_func: str) -> str:
        time_diff = hours_between(
            "obs_time", f"{window_func}(obs_time) {_BLOCK_WINDOW}"
        )
        return f"if(abs({time_diff}) <= {tolerance_hours}, {window_func}({measure}) {_BLOCK_WINDOW}, NULL)"

    return (
        _replicate_to_blocks(readings, tolerance_hours, tolerance_hours)
        .selectExpr(
            "*",
            f"{adjacent_value_expr('lag')} AS previous_{measure}",
            f"{adjacent_value_expr('lead')} AS next_{measure}",
        )
        .filter(f"block = {_OWN_BLOCK_SQL}")
        .drop("block")
    )


def join_as_of(
    readings: DataFrame, right_df: DataFrame, tolerance_hours: int, match_time_col: str
) -> DataFrame:
    """As-of join each reading to its station's latest row in `right_df` that is at most `tolerance_hours` old.

    The matched row's timestamp is returned as `match_time_col`. Both sides are unioned and sorted together, which
    avoids generating the candidate pairs of a range join.
    """
    value_cols = [
        name for name in right_df.columns if name not in ("station_id", "obs_time")
    ]
    right_struct = (
        f"struct({', '.join([f'obs_time AS {match_time_col}', *value_cols])}) AS offer"
    )
    replicated_right = _replicate_to_blocks(
        right_df.selectExpr("station_id", "obs_time", right_struct), 0, tolerance_hours
    )
    latest_expr = """last(offer, true) OVER (
        PARTITION BY station_id, block ORDER BY obs_time, offer IS NULL ROWS UNBOUNDED PRECEDING
    )"""
    within_tolerance = (
        f"{hours_between(f'latest.{match_time_col}', 'obs_time')} <= {tolerance_hours}"
    )
    matched_exprs = (
        f"if({within_tolerance}, latest.{name}, NULL) AS {name}"
        for name in (match_time_col, *value_cols)
    )
    return (
        union_all(
            [readings.selectExpr("*", f"{_OWN_BLOCK_SQL} AS block"), replicated_right]
        )
        .selectExpr("*", f"{latest_expr} AS latest")
        .filter("offer IS NULL")
        .selectExpr(*readings.columns, *matched_exprs)
    )


def _find_block_runs(
    readings: DataFrame, measures: Sequence[str], step_hours: int
) -> DataFrame:
    """Find constant-value runs within each block, flagging those that include the block's first or last reading.

    Most readings match neither neighbour and aren't on a block boundary. They can't be part of a run and are dropped.
    """

    def matches_adjacent_expr(name: str, window_func: str) -> str:
        time_diff = hours_between(
            "obs_time", f"{window_func}(obs_time) {_BLOCK_WINDOW}"
        )
        return f"coalesce({name} = {window_func}({name}) {_BLOCK_WINDOW} AND abs({time_diff}) <= {step_hours}, false)"

    flagged = readings.selectExpr("*", f"{_OWN_BLOCK_SQL} AS block").selectExpr(
        "*",
        f"lag(obs_time) {_BLOCK_WINDOW} IS NULL AS opens_block",
        f"lead(obs_time) {_BLOCK_WINDOW} IS NULL AS closes_block",
        *(
            f"{matches_adjacent_expr(name, window_func)} AS {name}_{window_func}"
            for name in measures
            for window_func in ("lag", "lead")
        ),
    )
    unpivot_expr = inline_rows(
        f"'{name}' AS measure_name, {name} AS value, {name}_lag AS follows, {name}_lead AS followed"
        for name in measures
    )
    run_id_expr = "count_if(NOT follows) OVER (PARTITION BY station_id, block, measure_name ORDER BY obs_time)"
    return (
        flagged.selectExpr(
            "station_id",
            "block",
            "obs_time",
            "opens_block",
            "closes_block",
            unpivot_expr,
        )
        .filter(
            "value IS NOT NULL AND (follows OR followed OR opens_block OR closes_block)"
        )
        .selectExpr("*", f"{run_id_expr} AS stretch")
        .groupBy("station_id", "block", "measure_name", "stretch", "value")
        .agg(
            *to_columns(
                "min(obs_time) AS start_time",
                "max(obs_time) AS end_time",
                "count(*) AS readings",
                "bool_or(opens_block) AS opens_block",
                "bool_or(closes_block) AS closes_block",
            )
        )
    )


def find_constant_runs(
    readings: DataFrame, measures: Sequence[str], min_hours: int, step_hours: int = 1
) -> DataFrame:
    """Find constant-`value` runs of at least `min_hours`, with consecutive readings at most `step_hours` apart."""
    if step_hours > _BLOCK_HOURS:
        raise ValueError(f"Readings of a run can be at most {_BLOCK_HOURS} hours apart")
    meets_min_duration = f"{hours_between('start_time', 'end_time')} >= {min_hours}"
    window = "OVER (PARTITION BY station_id, measure_name ORDER BY start_time)"
    continues_previous_run = f"""opens_block AND lag(closes_block) {window} AND value = lag(value) {window}
        AND {hours_between(f"lag(end_time) {window}", "start_time")} <= {step_hours}"""
    return (
        _find_block_runs(readings, measures, step_hours)
        .filter(f"opens_block OR closes_block OR {meets_min_duration}")
        .selectExpr("*", f"coalesce({continues_previous_run}, false) AS carries_on")
        .selectExpr("*", f"count_if(NOT carries_on) {window} AS run")
        .groupBy("station_id", "measure_name", "run", "value")
        .agg(
            *to_columns(
                "min(start_time) AS start_time",
                "max(end_time) AS end_time",
                "sum(readings) AS readings",
            )
        )
        .filter(meets_min_duration)
        .select(
            "station_id", "measure_name", "start_time", "end_time", "readings", "value"
        )
    )


def merge_spans(
    spans: DataFrame,
    gap_hours: int,
    extra_aggs: dict[str, str] | None = None,
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Merge each key's intervals, `start_time` to `end_time`, that overlap or are at most `gap_hours` apart.

    `extra_aggs` maps each additional column to an aggregate function, such as `sum` or `max`. A single reading is a
    zero-length span, and the result can be merged again with later spans. Spans that start in the same `gap_hours`
    block always merge, so they are pre-aggregated and each window partition holds at most one row per block.
    """
    agg_funcs = {"start_time": "min", "end_time": "max", **(extra_aggs or {})}
    agg_cols = to_columns(
        *(f"{agg_func}({name}) AS {name}" for name, agg_func in agg_funcs.items())
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_time"
    previous_max_end = f"max(end_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.groupBy(
            *keys, *to_columns(f"{time_bucket('start_time', gap_hours)} AS block")
        )
        .agg(*agg_cols)
        .selectExpr(
            "*",
            f"{hours_between(previous_max_end, 'start_time')} > {gap_hours} AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS span_no")
        .groupBy(*keys, "span_no")
        .agg(*agg_cols)
        .drop("span_no")
    )
