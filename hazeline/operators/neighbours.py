"""Spatial operators on the daily values of nearby stations.

No operator enumerates all station pairs within a radius. Co-located stations are grouped into one site, sites are
aggregated by grid cell when the whole cell is in range, and nearest-neighbour searches stop at the first radius that
contains enough stations.
"""

from pyspark.sql import DataFrame

from hazeline.folders import checkpointed, materialize
from hazeline.frames import join_aggregate, repartition_by_keys, union_all
from hazeline.functions.sql import to_columns
from hazeline.operators.components import connected_components
from hazeline.operators.periods import join_periods
from hazeline.operators.places import (
    explode_grid_cells,
    find_covering_cells,
    build_spanning_edges,
    map_stations_to_sites,
    join_within_radius,
)

_SITE_DAY_KEY = ["site", "obs_date"]
_CELL_DAY_KEY = ["cell", "obs_date"]
_REQUEST_DAY_KEY = ["request_id", "obs_date"]

# Successive radii of the nearest-neighbour search, as fractions of the maximum radius.
_SEARCH_RADIUS_FRACTIONS = (1 / 256, 1 / 64, 1 / 16, 1 / 4, 1)

_DISTANCE_METRES_SQL = "floor(distance_km * 1000 + 0.5D)"
ORDER_BY_DISTANCE = f"ORDER BY {_DISTANCE_METRES_SQL}, station_id"


def _select_median_candidates(
    cell_values: DataFrame, covering_cells: DataFrame
) -> DataFrame:
    """Return, per site and day, the sorted `middle` values of its cells and `neighbours`, the value count minus one.

    Each cell's n values are sorted once and split into blocks of size sqrt(n). The block bounds and sizes bracket the
    median, so a site only counts the blocks below that range and explodes the ones that overlap it.
    """
    cell_partition = "PARTITION BY cell, obs_date"
    site_partition = "PARTITION BY site, obs_date"
    block_expr = f"(row_number() OVER ({cell_partition} ORDER BY value) - 1) DIV ceil(sqrt(count(*) OVER ({cell_partition}))) AS block"
    block_aggs = to_columns(
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS size",
        "collect_list(value) AS values",
    )
    blocks = materialize(
        cell_values.selectExpr("*", block_expr)
        .groupBy(*_CELL_DAY_KEY, "block")
        .agg(*block_aggs)
    )
    first_rank = "(neighbours - 1) DIV 2"
    last_rank = "least(neighbours DIV 2 + 1, neighbours)"
    # This join has a high fan-out. Repartition both sides so it stays parallel whichever side Spark broadcasts.
    candidate_blocks = (
        repartition_by_keys(blocks.drop("values"), *_CELL_DAY_KEY, "block")
        .join(repartition_by_keys(covering_cells, "site", "cell"), "cell")
        .selectExpr(
            "*",
            f"sum(size) OVER ({site_partition}) - 1 AS neighbours",
            f"sum(size) OVER ({site_partition} ORDER BY low ROWS UNBOUNDED PRECEDING) - size AS at_most_before",
            f"sum(size) OVER ({site_partition} ORDER BY high ROWS UNBOUNDED PRECEDING) AS at_least_up_to",
        )
        .selectExpr(
            "*",
            f"high < max(if(at_most_before <= {first_rank}, low, NULL)) OVER ({site_partition}) AS is_below",
            f"low > min(if(at_least_up_to > {last_rank}, high, NULL)) OVER ({site_partition}) AS is_above",
        )
        .selectExpr("*", f"sum(if(is_below, size, 0)) OVER ({site_partition}) AS below")
        .filter("NOT is_below AND NOT is_above")
    )
    return (
        join_aggregate(candidate_blocks, blocks, [*_CELL_DAY_KEY, "block"])
        .selectExpr(*_SITE_DAY_KEY, "neighbours", "below", "explode(values) AS value")
        .selectExpr(
            "*",
            f"below + row_number() OVER ({site_partition} ORDER BY value) - 1 AS position",
        )
        .filter(f"position BETWEEN {first_rank} AND {last_rank}")
        .groupBy(*_SITE_DAY_KEY, "neighbours")
        .agg(*to_columns("sort_array(collect_list(value)) AS middle"))
    )


def with_neighbour_medians(
    daily: DataFrame, stations: DataFrame, measure: str, radius_km: float
) -> DataFrame:
    """Add the count and median value of the other stations within the radius to each station-day with coordinates.

    Values around a site, including its own, are ranked once for all sites that cover the same cells. Excluding one
    value shifts the median by at most one rank, so each station's leave-one-out median needs only three middle values.
    """
    # Checkpoint so that a station's own value compares exactly equal. A recomputed mean may not be bit-identical.
    located = checkpointed(daily.join(map_stations_to_sites(stations), "station_id"))
    cells_by_site = (
        find_covering_cells(located, radius_km)
        .groupBy("site")
        .agg(*to_columns("sort_array(collect_list(cell)) AS cells"))
    )
    canonical_sites = cells_by_site.groupBy("cells").agg(
        *to_columns("min(site) AS first_site")
    )
    with_canonical_site = located.join(
        join_aggregate(cells_by_site, canonical_sites, ["cells"]), "site"
    ).selectExpr(*daily.columns, "first_site AS site")
    cell_values = explode_grid_cells(located, radius_km).selectExpr(
        *_CELL_DAY_KEY, f"{measure} AS value"
    )
    median_candidates = _select_median_candidates(
        cell_values,
        canonical_sites.selectExpr("first_site AS site", "explode(cells) AS cell"),
    )

    def leave_one_out_expr(position: str) -> str:
        return f"if(get(middle, {position}) < {measure}, get(middle, {position}), get(middle, {position} + 1))"

    median_expr = f"({leave_one_out_expr('0')} + {leave_one_out_expr('int(1 - neighbours % 2)')}) / 2"
    return with_canonical_site.join(median_candidates, _SITE_DAY_KEY).selectExpr(
        *daily.columns, "neighbours", f"{median_expr} AS neighbour_median"
    )


def find_nearest_reporting_stations(
    requests: DataFrame, daily: DataFrame, stations: DataFrame, radius_km: float, k: int
) -> DataFrame:
    """Return the `daily` rows of the `k` nearest stations within the radius for each request and day in its period.

    Each row has `distance_km` and a rank (`place`), ordered by distance in whole metres and then by station id. The
    search radius expands in steps, and only request-days with fewer than `k` stations continue to the next step.
    """
    candidates = materialize(
        daily.join(map_stations_to_sites(stations), "station_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY site, obs_date ORDER BY station_id) AS place",
        )
        .filter(f"place <= {k}")
        .selectExpr(
            "obs_date",
            "latitude",
            "longitude",
            f"struct({', '.join(daily.columns)}) AS day",
        )
    )
    dates = candidates.selectExpr("0 AS calendar", "obs_date").distinct()
    request_periods = requests.selectExpr(
        "0 AS calendar", "request_id", "latitude", "longitude", "start_date", "end_date"
    )
    pending = join_periods(
        materialize(dates), materialize(request_periods), ["calendar"]
    ).select(*_REQUEST_DAY_KEY, "latitude", "longitude")
    results = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        # A station within a metre of the current radius could tie with one just outside it.
        boundary_filter = (
            f"{_DISTANCE_METRES_SQL} < {radius_km * fraction * 1000 - 1}D"
            if fraction < 1
            else "true"
        )
        ranked = (
            join_within_radius(pending, candidates, radius_km * fraction, ["obs_date"])
            .filter(boundary_filter)
            .selectExpr("request_id", "distance_km", "near_day.*")
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY request_id, obs_date {ORDER_BY_DISTANCE}) AS place",
            )
            .filter(f"place <= {k}")
            .selectExpr(
                "*", "count(*) OVER (PARTITION BY request_id, obs_date) AS found"
            )
        )
        results.append(
            materialize(
                ranked.filter(f"found >= {k if fraction < 1 else 1}").drop("found")
            )
        )
        pending = pending.join(
            results[-1].filter("place = 1"), _REQUEST_DAY_KEY, "left_anti"
        )
    return union_all(results)


def estimate_at_points(
    requests: DataFrame,
    daily: DataFrame,
    stations: DataFrame,
    measure: str,
    radius_km: float,
    k: int,
) -> DataFrame:
    """Estimate the measure per request and day by inverse distance weighting of the `k` nearest reporting stations.

    Distances are clamped to a minimum of 100 m.
    """
    return (
        find_nearest_reporting_stations(requests, daily, stations, radius_km, k)
        .selectExpr("*", "1 / greatest(distance_km, 0.1D) AS weight")
        .groupBy(*_REQUEST_DAY_KEY)
        .agg(
            *to_columns(
                "int(count(*)) AS station_count",
                "min_by(station_id, place) AS nearest_station",
                f"sum(weight * {measure}) / sum(weight) AS {measure}",
            )
        )
    )


def fill_from_neighbours(
    dense_daily: DataFrame, stations: DataFrame, measure: str, radius_km: float
) -> DataFrame:
    """Return one row per null in a dense daily series, with `filled_value`, `round_no` and `donors` (null if unfilled).

    A gap is imputed with the mean of its neighbours' values on that date, and becomes a donor in the next round. A
    remaining gap had no donors before the previous round, so each round reads only the values filled in that round.
    """
    with_sites = checkpointed(
        dense_daily.join(map_stations_to_sites(stations), "station_id", "left")
    )
    located = with_sites.filter("site IS NOT NULL")
    site_day_cols = [*_SITE_DAY_KEY, "latitude", "longitude"]
    site_days = located.groupBy(*site_day_cols).agg(
        *to_columns(
            f"sum({measure}) AS total",
            f"count({measure}) AS known",
            f"count_if({measure} IS NULL) AS gaps",
        )
    )
    pending = site_days.filter("gaps > 0").select(*site_day_cols, "gaps")
    donors = site_days.filter("known > 0")
    covering_cells = find_covering_cells(located, radius_km)
    fills = []
    while not fills or not fills[-1].isEmpty():
        cell_totals = (
            explode_grid_cells(donors, radius_km)
            .groupBy(*_CELL_DAY_KEY)
            .agg(*to_columns("sum(total) AS total", "sum(known) AS known"))
        )
        estimates = materialize(
            join_aggregate(
                pending.join(covering_cells, "site"), cell_totals, _CELL_DAY_KEY, "left"
            )
            .groupBy(*site_day_cols, "gaps")
            .agg(
                *to_columns(
                    "sum(total) / sum(known) AS filled_value",
                    "int(sum(known)) AS donors",
                )
            )
        )
        filled = estimates.filter("donors IS NOT NULL")
        fills.append(
            filled.selectExpr(
                *_SITE_DAY_KEY,
                "filled_value",
                f"{len(fills) + 1} AS round_no",
                "donors",
            )
        )
        pending = estimates.filter("donors IS NULL").select(*site_day_cols, "gaps")
        donors = filled.selectExpr(
            *site_day_cols, "filled_value * gaps AS total", "gaps AS known"
        )
    gaps = with_sites.filter(f"{measure} IS NULL").join(
        union_all(fills), _SITE_DAY_KEY, "left"
    )
    return gaps.select("station_id", "obs_date", "filled_value", "round_no", "donors")


def label_regional_events(
    daily: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Add an `event` id shared by connected station-days: consecutive at one station, or same-day within the radius.

    Each graph node is a run of consecutive days at one station. The edges come from `build_spanning_edges`.
    """
    row_number_expr = "row_number() OVER (PARTITION BY station_id ORDER BY obs_date)"
    # Ids are generated after the last shuffle and checkpointed at once, so task retries can't make them inconsistent.
    with_nodes = checkpointed(
        daily.join(map_stations_to_sites(stations), "station_id", "left")
        .selectExpr("*", f"unix_date(obs_date) - {row_number_expr} AS spell_no")
        .selectExpr("*", "monotonically_increasing_id() AS day_id")
        .selectExpr("*", "min(day_id) OVER (PARTITION BY station_id, spell_no) AS node")
    )
    components = connected_components(
        build_spanning_edges(with_nodes.filter("site IS NOT NULL"), radius_km)
    )
    return with_nodes.join(components, "node", "left").selectExpr(
        *daily.columns, "coalesce(component, node) AS event"
    )
