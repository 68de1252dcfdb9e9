"""Detection and removal of duplicate readings.

Most readings are unique, so map-side aggregation would not reduce the shuffle and would hold a task's entire input in
memory. Readings are instead repartitioned as is by station and day, with the partition count scaled to the row count.
Only hot keys are pre-aggregated, so even a reading duplicated a billion times causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from hazeline.frames import get_parallelism, join_aggregate, union_all
from hazeline.functions.flags import SEPARATOR
from hazeline.functions.localtime import LOCAL_ZONE, local_date
from hazeline.functions.sql import to_columns, total
from hazeline.schema import READING_KEY

# Target number of readings per task, which takes a few hundred megabytes of memory.
TASK_READINGS = 400_000

# Readings sampled per task to detect hot keys. Sampling does not affect the results.
_SAMPLES_PER_TASK = 1000

_STATION_DAY_KEY = ["station_id", "local_day"]


def _aggregate_first_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tallies: Sequence[str]
) -> DataFrame:
    value_cols = [
        name
        for name in df.columns
        if name not in (*keys, *order, *map(_parse_alias, tallies))
    ]
    grouped = df.groupBy(*keys)
    if len(order) > 1:
        first_row_expr = f"min(struct({', '.join([*order, *value_cols])})) AS first_row"
        return (
            grouped.agg(*to_columns(first_row_expr, *tallies))
            .selectExpr("*", "first_row.*")
            .drop("first_row")
        )
    # Using one aggregate per column avoids a sort and lets Spark prune unused columns.
    (order_col,) = order
    first_value_exprs = (
        f"min_by({name}, {order_col}) AS {name}" for name in value_cols
    )
    return grouped.agg(
        *to_columns(f"min({order_col}) AS {order_col}", *first_value_exprs, *tallies)
    )


def _parse_alias(tally: str) -> str:
    return tally.rpartition(" AS ")[2].strip("`")


def _find_hot_keys(
    df: DataFrame, key_expr: str, sample_fraction: float, max_keys: int
) -> list[int]:
    """Return up to `max_keys` of the most frequent keys that appear more than twice in a random sample."""
    key_counts_df = (
        df.selectExpr(f"{key_expr} AS key")
        .sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
    )
    return [
        row.key
        for row in key_counts_df.filter("count > 2")
        .orderBy(desc("count"), "key")
        .take(max_keys)
    ]


def deduplicate_by_day(
    readings_df: DataFrame,
    zone: str = LOCAL_ZONE,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = ("seq",),
    tallies: Sequence[str] = (),
    station_days_df: DataFrame | None = None,
) -> DataFrame:
    """Like `deduplicate`, but add `local_day`. The result can be grouped by station and day without another shuffle.

    `keys` must include the station and time. If given, `station_days_df` lists the distinct stations and dates to keep.
    The input is counted and sampled eagerly, so pass a table scan rather than a DataFrame that is expensive to compute.
    """
    row_count = readings_df.count()
    key_hash = f"xxhash64({', '.join(keys)})"
    num_partitions = max(get_parallelism(readings_df), row_count // TASK_READINGS + 1)
    df = readings_df.selectExpr("*", f"{local_date(zone=zone)} AS local_day")
    keys = [*keys, "local_day"]
    # Any key outside the `num_partitions` most frequent has fewer rows than an average partition.
    if hot_keys := _find_hot_keys(
        readings_df,
        key_hash,
        min(1.0, num_partitions * _SAMPLES_PER_TASK / max(row_count, 1)),
        num_partitions,
    ):
        is_hot_key = (
            f"{key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})"
        )
        df = union_all(
            [
                df.filter(f"NOT {is_hot_key}"),
                _aggregate_first_row(df.filter(is_hot_key), keys, order, tallies),
            ]
        )
        parsed_aggs = (tally.rpartition(" AS ") for tally in tallies)
        tallies = [
            f"coalesce(max({alias}), {aggregate}) AS {alias}"
            for aggregate, _, alias in parsed_aggs
        ]
    df = df.repartition(num_partitions, *_STATION_DAY_KEY)
    if station_days_df is not None:
        # Use an inner join: Spark would push a semi join below the repartition, adding an extra shuffle.
        df = df.join(
            station_days_df.toDF(*_STATION_DAY_KEY).hint("merge"), _STATION_DAY_KEY
        )
    return _aggregate_first_row(df, keys, order, tallies)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = ("seq",),
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, sorted by `order`. `tallies` are aliased aggregates over all rows for the key."""
    if len(order) > 1 or not set(READING_KEY) <= set(keys):
        return _aggregate_first_row(df, keys, order, tallies)
    return deduplicate_by_day(df, keys=keys, order=order, tallies=tallies).drop(
        "local_day"
    )


def mark_duplicates(readings_df: DataFrame) -> DataFrame:
    """Add `kept_seq`: the lowest `seq` among readings with the same station and time, or null for unique readings."""
    key_counts_df = readings_df.groupBy(*READING_KEY).agg(
        *to_columns("min(seq) AS kept_seq", "count(*) AS copies")
    )
    return join_aggregate(
        readings_df,
        key_counts_df.filter("copies > 1").drop("copies"),
        READING_KEY,
        "left",
    )


def compare_duplicates(readings_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each duplicated station and time, list conflicting measures and count values found only in later copies."""
    duplicates_df = mark_duplicates(readings_df).filter("kept_seq IS NOT NULL")
    versions_df = duplicates_df.groupBy(*READING_KEY, *measures).agg(
        *to_columns("count(*) AS copies", "min(seq) AS seq")
    )
    conflict_exprs = (
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(measures)
    )
    recoverable_sql = total(
        f"int(min_by({name}, seq) IS NULL AND count({name}) > 0)" for name in measures
    )
    return versions_df.groupBy(*READING_KEY).agg(
        *to_columns(
            "sum(copies) AS copies",
            "min(seq) AS kept_seq",
            "count(*) AS versions",
            f"concat_ws({SEPARATOR}, {', '.join(conflict_exprs)}) AS conflicting",
            f"{recoverable_sql} AS recoverable",
        )
    )
