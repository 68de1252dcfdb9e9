"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import any_of, to_columns, literal

# Log-scale buckets about 1.5% wide, so the full range of doubles needs fewer than 100,000 buckets.
_BUCKET_SQL = "floor(signum(value) * log1p(abs(value)) * 64)"


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], measure: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return `value_count` and the named quantiles per group, linearly interpolated at zero-based rank (n - 1) * p.

    Spark's `percentile` holds all of a group's distinct values in one task's memory. This instead uses a per-group
    histogram to find the buckets containing the target ranks, and sorts only their distinct values. Keys must not be null.
    """
    keys_sql = ", ".join(keys)
    ranks = {
        name: f"((value_count - 1) * {literal(probability)})"
        for name, probability in quantiles.items()
    }

    def contains_rank_sql(rank: str) -> str:
        return f"below <= {rank} AND {rank} < below + weight"

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if({contains_rank_sql(rank)}, value, NULL))"

    def quantile_sql(rank: str) -> str:
        lower = value_at_rank_sql(f"floor({rank})")
        upper = value_at_rank_sql(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    value_counts_df = (
        df.filter(f"{measure} IS NOT NULL")
        .groupBy(*keys, *to_columns(f"{measure} AS value"))
        .agg(*to_columns("count(*) AS weight"))
        .selectExpr("*", f"{_BUCKET_SQL} AS bucket")
    )
    target_buckets_df = (
        value_counts_df.groupBy(*keys, "bucket")
        .agg(*to_columns("sum(weight) AS weight"))
        .selectExpr(
            "*",
            f"sum(weight) OVER (PARTITION BY {keys_sql} ORDER BY bucket) - weight AS below",
            f"sum(weight) OVER (PARTITION BY {keys_sql}) AS value_count",
        )
        .filter(
            any_of(
                contains_rank_sql(f"{round_fn}({rank})")
                for rank in ranks.values()
                for round_fn in ("floor", "ceil")
            )
        )
        .selectExpr(
            f"struct({keys_sql}, bucket) AS place",
            "below AS below_bucket",
            "value_count",
        )
    )
    count_below_sql = f"below_bucket + sum(weight) OVER (PARTITION BY {keys_sql}, bucket ORDER BY value) - weight"
    # A single struct join key adds no null filters to either branch, so Spark can reuse the first shuffle for both.
    return (
        value_counts_df.selectExpr("*", f"struct({keys_sql}, bucket) AS place")
        .join(target_buckets_df, "place")
        .selectExpr("*", f"{count_below_sql} AS below")
        .groupBy(*keys, "value_count")
        .agg(
            *to_columns(
                *(f"{quantile_sql(rank)} AS {name}" for name, rank in ranks.items())
            )
        )
    )
