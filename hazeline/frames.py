"""DataFrame union, join and repartitioning helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnArrays = dict[str, np.ndarray | Sequence]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping keys, allowing skewed keys to be split across tasks.

    AQE splits a skewed join only if both sides end in a shuffle introduced for that join. With the original keys,
    `agg_df` would reuse its aggregation shuffle. Adding their hash as an extra join key forces a new one.
    """
    left, right = (
        side.selectExpr("*", f"hash({', '.join(keys)}) AS key_hash")
        for side in (df, agg_df)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def join_without_broadcast(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_aggregate`, but force a sort-merge join for when both sides scale with the data.

    Spark picks broadcast candidates by compressed size, and ids and timestamps compress to almost nothing.
    """
    return join_aggregate(left_df, right_df.hint("merge"), keys, how)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before its rows are exploded. Large scans are not shuffled."""
    return (
        df
        if df.rdd.getNumPartitions() >= get_parallelism(df)
        else df.repartition(get_parallelism(df), key)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by key for work that is expensive relative to its input size, such as opening a file per key.

    AQE coalesces partitions by size and would run all of it in one task. An explicit partition count prevents that,
    and partitioning on the hash stops Spark from reusing an earlier, coalesced shuffle on the same keys.
    """
    return df.repartition(get_shuffle_partitions(df), xxhash64(*keys))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by keys for compute-heavy work, using an explicit partition count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[ColumnArrays], ColumnArrays | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group's columns as NumPy arrays, returning the keys and the columns of `schema`.

    `func` may return None to emit no rows. Each group must fit in a task's memory. Null and NaN are interchangeable.
    """
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        inputs = {name: group[name].to_numpy() for name in group.column_names}
        outputs = func(inputs)
        if outputs is None:
            return arrow_schema.empty_table()
        num_rows = len(next(iter(outputs.values())))
        columns = {name: inputs[name][:1].repeat(num_rows) for name in keys} | outputs
        arrays = [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        return pa.table(arrays, schema=arrow_schema)

    return repartition_and_group(df, *keys).applyInArrow(process_group, output_schema)
