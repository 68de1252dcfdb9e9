"""Station locations and spatial joins.

Radius searches run on sites (distinct coordinates), so co-located stations are processed as a single point. A site is
identified by its lowest station id. Sites are indexed in a hierarchical 3D grid of cubic cells, so a cell entirely
inside or outside a radius can be accepted or pruned without checking its individual sites.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import join_aggregate, union_all
from hazeline.functions.sql import array_of, to_columns, literal, total

EARTH_RADIUS_KM = 6371
UNKNOWN_AREA = "unknown"

_COORDINATES = ["latitude", "longitude"]
_HAS_COORDINATES_SQL = (
    "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
)

# Convert latitude and longitude in degrees to Cartesian coordinates on the unit sphere.
_CARTESIAN_AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}

_HAVERSINE_SQL = """pow(sin(radians(near_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(near_latitude)) * pow(sin(radians(near_longitude - longitude) / 2), 2)"""
_DISTANCE_KM_SQL = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least(1D, {_HAVERSINE_SQL})))"

# Minimum and maximum Euclidean distance between two bounding boxes, in unit-sphere coordinates.
_MIN_BOX_DISTANCE_SQL = f"sqrt({total(f'pow(greatest(0, low_{axis} - near_high_{axis}, near_low_{axis} - high_{axis}), 2)' for axis in _CARTESIAN_AXES)})"
_MAX_BOX_DISTANCE_SQL = f"sqrt({total(f'pow(greatest(high_{axis} - near_low_{axis}, near_high_{axis} - low_{axis}), 2)' for axis in _CARTESIAN_AXES)})"

# Unit-sphere tolerance for rounding error (a few micrometres on Earth). Borderline cases are resolved per site.
_DISTANCE_TOLERANCE = 1e-12

# Cells are a quarter as wide as their parents. A covering uses this many grid levels, then individual sites.
_CELL_SPLIT_FACTOR = 4
_GRID_LEVELS = 3


def with_station_details(df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add `station_name`, `city` and `province`. A missing city or province defaults to `unknown`."""
    details_df = stations_df.selectExpr(
        "station_id", "station_name", "string(city_id) AS city", "province"
    )
    return df.join(details_df, "station_id", "left").fillna(
        UNKNOWN_AREA, ["city", "province"]
    )


def _get_distinct_sites(stations_df: DataFrame) -> DataFrame:
    return (
        stations_df.filter(_HAS_COORDINATES_SQL)
        .groupBy(*_COORDINATES)
        .agg(*to_columns("min(station_id) AS site"))
    )


def map_stations_to_sites(stations_df: DataFrame) -> DataFrame:
    """Return the `site` and coordinates of each station with a finite latitude and longitude."""
    return join_aggregate(
        stations_df, _get_distinct_sites(stations_df), _COORDINATES
    ).select("station_id", "site", *_COORDINATES)


def _chord_length(distance_km: float) -> float:
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def _add_near_prefix(df: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
    return df.selectExpr(
        *(
            name if name in join_keys else f"{name} AS near_{name}"
            for name in df.columns
        )
    )


def join_within_radius(
    origins_df: DataFrame,
    places_df: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each origin to the places within the radius that match on the `on` columns.

    Adds `distance_km` and the place's other columns, prefixed with `near_`. The join uses a 3D grid, which is continuous
    across the poles and the date line. Cube width equals the search diameter, so each origin probes eight cubes.
    """
    chord = _chord_length(radius_km) + 1e-9
    radius_sql = literal(chord)
    width_sql = literal(2 * chord)
    cube_keys = [f"cube_{axis}" for axis in _CARTESIAN_AXES]
    indexed_df = places_df.selectExpr(
        "*",
        *(
            f"floor({position} / {width_sql}) AS cube_{axis}"
            for axis, position in _CARTESIAN_AXES.items()
        ),
    )
    probes_df = origins_df.filter(_HAS_COORDINATES_SQL)
    for axis, position in _CARTESIAN_AXES.items():
        low, high = (
            f"floor(({position} {sign} {radius_sql}) / {width_sql})" for sign in "-+"
        )
        probes_df = probes_df.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    pairs_df = probes_df.join(
        _add_near_prefix(indexed_df, [*cube_keys, *on]), [*cube_keys, *on]
    ).drop(*cube_keys)
    return pairs_df.selectExpr("*", f"{_DISTANCE_KM_SQL} AS distance_km").filter(
        f"distance_km <= {literal(radius_km)}"
    )


def _grid_cell_sql(radius_km: float, level: int) -> str:
    """Return SQL for a site's cell id, [level, x, y, z]. Any two points in a top-level cell are within the radius."""
    side_length = literal(
        max(_chord_length(radius_km) - _DISTANCE_TOLERANCE, _DISTANCE_TOLERANCE)
        / math.sqrt(3)
    )
    return array_of(
        [
            f"{level}L",
            *(
                f"floor({position} / {side_length} * {_CELL_SPLIT_FACTOR**level}D)"
                for position in _CARTESIAN_AXES.values()
            ),
        ]
    )


def _compute_bounding_boxes(
    sites_df: DataFrame,
    radius_km: float,
    level: int,
    keys: Sequence[str] = (),
    *extra_aggs: str,
) -> DataFrame:
    """Return each `cell` at a level with its `parent`, its sites' bounding box and one representative site's coordinates."""
    cell_cols = to_columns(
        f"{_grid_cell_sql(radius_km, level)} AS cell",
        f"{_grid_cell_sql(radius_km, max(level - 1, 0))} AS parent",
    )
    return sites_df.groupBy(*keys, *cell_cols).agg(
        *to_columns(
            *(f"min_by({name}, site) AS {name}" for name in _COORDINATES),
            *(
                f"min({position}) AS low_{axis}"
                for axis, position in _CARTESIAN_AXES.items()
            ),
            *(
                f"max({position}) AS high_{axis}"
                for axis, position in _CARTESIAN_AXES.items()
            ),
            *extra_aggs,
        )
    )


_LEAF_CELL_SQL = f"array({_GRID_LEVELS}L, site)"


def explode_grid_cells(df: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row into one row per `cell` containing its site, for joining to `find_covering_cells` output."""
    cell_exprs = [
        *(_grid_cell_sql(radius_km, level) for level in range(_GRID_LEVELS)),
        _LEAF_CELL_SQL,
    ]
    return df.selectExpr("*", f"explode({array_of(cell_exprs)}) AS cell")


def find_covering_cells(df: DataFrame, radius_km: float) -> DataFrame:
    """For each `site`, return the fewest cells that cover exactly the sites within the radius, including itself.

    Only cells on the boundary of the search circle are subdivided, which avoids listing every site in a dense area.
    """
    sites_df = materialize(df.select("site", *_COORDINATES).distinct())
    bounds_exprs = (
        f"{position} AS {bound}_{axis}"
        for bound in ("low", "high")
        for axis, position in _CARTESIAN_AXES.items()
    )
    points_df = sites_df.selectExpr("*", *bounds_exprs)
    chord = _chord_length(radius_km)
    leaves_df = points_df.selectExpr(
        "*",
        f"{_LEAF_CELL_SQL} AS cell",
        f"{_grid_cell_sql(radius_km, _GRID_LEVELS - 1)} AS parent",
    )
    top_level_df, *lower_level_dfs = (
        _compute_bounding_boxes(sites_df, radius_km, level)
        for level in range(_GRID_LEVELS)
    )
    pairs_df = join_within_radius(points_df, top_level_df, 2 * radius_km)
    covering_dfs = []
    is_inside = f"{_MAX_BOX_DISTANCE_SQL} < {literal(chord - _DISTANCE_TOLERANCE)}"
    for children_df in (*lower_level_dfs, leaves_df):
        covering_dfs.append(pairs_df.filter(is_inside))
        boundary_df = pairs_df.filter(
            f"NOT {is_inside} AND {_MIN_BOX_DISTANCE_SQL} <= {literal(chord + _DISTANCE_TOLERANCE)}"
        )
        pairs_df = boundary_df.selectExpr(
            *points_df.columns, "near_cell AS near_parent"
        ).join(_add_near_prefix(children_df), "near_parent")
    covering_dfs.append(pairs_df.filter(f"{_DISTANCE_KM_SQL} <= {literal(radius_km)}"))
    return materialize(
        union_all(
            level_df.selectExpr("site", "near_cell AS cell")
            for level_df in covering_dfs
        )
    )


def build_spanning_edges(nodes_df: DataFrame, radius_km: float) -> DataFrame:
    """Return edges (`source`, `target`) giving each `node` a path to all nodes within the radius on the same `obs_date`.

    Nodes in a top-level cell form a star graph, so one edge is enough to connect two cells. A representative site from
    each cell is tested first. If those are out of range but the bounding boxes are not, the cells are subdivided until
    a matching pair is found or no candidates remain.
    """
    top_level_df = materialize(
        _compute_bounding_boxes(
            nodes_df, radius_km, 0, ["obs_date"], "min(node) AS source"
        )
    )
    members_df = nodes_df.selectExpr(
        "obs_date", f"{_grid_cell_sql(radius_km, 0)} AS cell", "node AS target"
    )
    edge_dfs = [
        join_aggregate(members_df, top_level_df, ["obs_date", "cell"]).select(
            "source", "target"
        )
    ]
    pairs_df = (
        join_within_radius(top_level_df, top_level_df, 3 * radius_km, ["obs_date"])
        .withColumnRenamed("near_source", "target")
        .filter("source < target")
    )
    for level in count(1):
        candidates_df = materialize(
            pairs_df.filter(
                f"{_MIN_BOX_DISTANCE_SQL} <= {literal(_chord_length(radius_km) + _DISTANCE_TOLERANCE)}"
            ).selectExpr(
                "obs_date",
                "source",
                "target",
                "cell AS parent",
                "near_cell AS near_parent",
                f"{_DISTANCE_KM_SQL} <= {literal(radius_km)} AS linked",
                f"{_MAX_BOX_DISTANCE_SQL} - {_MIN_BOX_DISTANCE_SQL} > {literal(_DISTANCE_TOLERANCE)} AS divisible",
            )
        )
        edge_dfs.append(
            candidates_df.filter("linked").select("source", "target").distinct()
        )
        unresolved_df = candidates_df.filter("divisible AND NOT linked").join(
            edge_dfs[-1], ["source", "target"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return union_all(edge_dfs)
        children_df = _compute_bounding_boxes(nodes_df, radius_km, level, ["obs_date"])
        pairs_df = unresolved_df.join(children_df, ["obs_date", "parent"])
        pairs_df = pairs_df.join(
            _add_near_prefix(children_df, ["obs_date"]), ["obs_date", "near_parent"]
        )
