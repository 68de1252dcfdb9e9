"""Estimate a common daily level for an area whose set of reporting stations changes over time.

The model is value = daily level + station offset, with an L2 penalty on the offsets. Expressing the levels in terms
of the offsets leaves one equation per station. The conjugate gradient method solves this system with one pass over
the station-days per iteration, so neither an area's stations nor its date range has to fit in a single task.
"""

from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import join_aggregate
from hazeline.functions.sql import to_columns, literal

# Stop when the squared error falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-22


def _sum_station_deviations(
    station_days: DataFrame, value_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return each station's number of `days` and its summed deviation from the area's daily means (`excess`)."""
    daily_means = station_days.groupBy("area", "obs_date").agg(
        *to_columns(f"avg({value_col}) AS day_mean")
    )
    by_station = join_aggregate(
        station_days, daily_means, ["area", "obs_date"]
    ).groupBy("area", "station_id", *passthrough_cols)
    return by_station.agg(
        *to_columns("count(*) AS days", f"sum({value_col} - day_mean) AS excess")
    )


def _solve_station_offsets(observations: DataFrame, max_steps: int) -> DataFrame:
    """Solve for the station offsets by conjugate gradient, preconditioned by each station's number of days.

    Search directions are centred per area because the offsets must sum to 0.
    """
    state = materialize(_sum_station_deviations(observations, "value")).selectExpr(
        "*", "0D AS offset", "excess AS residual", "0D AS direction"
    )
    station_days = observations.select("station_id", "obs_date")
    errors = []
    for _ in range(max_steps):
        error = (
            state.selectExpr("sum(residual * residual / (days + 1))").first()[0] or 0
        )
        beta = error / errors[-1] if errors else 0
        errors.append(error)
        if error <= _CONVERGENCE_TOLERANCE * max(errors[0], 1):
            return state
        area_means = state.groupBy("area").agg(
            *to_columns("avg(residual / (days + 1)) AS centre")
        )
        direction_expr = (
            f"residual / (days + 1) - centre + {literal(beta)} * direction AS direction"
        )
        search_directions = join_aggregate(state, area_means, ["area"]).selectExpr(
            "area", "station_id", "offset", "residual", direction_expr
        )
        state = materialize(
            _sum_station_deviations(
                station_days.join(search_directions, "station_id"),
                "direction",
                "offset",
                "residual",
                "direction",
            )
        )
        (curvature,) = state.selectExpr("sum(direction * (direction + excess))").first()
        step_size = literal(error / curvature)
        update_exprs = (
            f"offset + {step_size} * direction AS offset",
            f"residual - {step_size} * (direction + excess) AS residual",
        )
        state = state.selectExpr(
            "area", "station_id", "days", "direction", *update_exprs
        )
    raise ArithmeticError(f"The stations' offsets didn't converge in {max_steps} steps")


def estimate_area_levels(
    daily: DataFrame, area_col: str, measure: str, max_steps: int = 1000
) -> DataFrame:
    """Estimate the `level` per area and `obs_date` from one value per station and day.

    Each station must belong to one area. The input is scanned several times, so pass a written or checkpointed table.
    """
    observations = daily.selectExpr(
        f"{area_col} AS area", "station_id", "obs_date", f"{measure} AS value"
    )
    offsets = _solve_station_offsets(observations, max_steps).select(
        "station_id", "offset"
    )
    levels = (
        observations.join(offsets, "station_id")
        .groupBy("area", "obs_date")
        .agg(*to_columns("avg(value - offset) AS level"))
    )
    return levels.withColumnRenamed("area", area_col)
