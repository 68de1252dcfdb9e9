"""Split a corpus into shards of nearly equal byte size, using sample-based range partitioning as in a sample sort.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into many more ranges
than shards. Exact range sizes are then computed, oversized ranges are resampled and split again, and consecutive
ranges are merged into shards. Only samples and range totals are collected; their number depends on the parameters.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from hazeline.folders import RAW_LOCAL_FS_OPTIONS, materialize
from hazeline.functions.sql import to_columns
from hazeline.llm.corpus import select_texts

_SAMPLES_PER_RANGE = 8

# A range is oversized if it exceeds the target size by more than this factor.
_MAX_SKEW_FACTOR = 2

# A key's high bits hash the text and these low bits hash the id, so duplicates sort together but can still be split.
_ID_MASK = (1 << 24) - 1


def build_keyed_records(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """Return `doc_id` and `text` with their `size` (UTF-8 bytes plus `overhead`) and the sort key `shard_key`."""
    key_expr = f"xxhash64(text) & ~{_ID_MASK}L | xxhash64(doc_id) & {_ID_MASK}L"
    return select_texts(docs).selectExpr(
        "*", f"octet_length(text) + {overhead}L AS size", f"{key_expr} AS shard_key"
    )


def _lookup_range_value(boundaries: np.ndarray, values: np.ndarray) -> Column:
    """Look up the value for the range containing each record's key. Boundaries are inclusive lower bounds."""

    @arrow_udf("BIGINT")
    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(boundaries, keys.to_numpy(), side="right")].astype(
                np.int64
            )
        )

    return look_up("shard_key")


def _range_index(boundaries: np.ndarray) -> Column:
    return _lookup_range_value(boundaries, np.arange(len(boundaries) + 1)).alias(
        "range_no"
    )


def _sample_quantiles(keys_df: DataFrame, target_bytes: float, seed: int) -> np.ndarray:
    """Return boundary keys about `target_bytes` apart, estimated from a sample weighted by record size."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(shard_key, {seed}), 11) / {float(1 << 53)}D"
    )
    sampled_by_key = keys_df.where(
        f"{uniform_expr} * {bytes_per_sample}D < size"
    ).groupBy("shard_key")
    sample = (
        sampled_by_key.agg(
            *to_columns(f"sum(greatest(size, ceil({bytes_per_sample}D))) AS weight")
        )
        .toArrow()
        .sort_by("shard_key")
    )
    weights = sample["weight"].to_numpy()
    bucket_ids = (np.cumsum(weights) - weights) // target_bytes
    return sample["shard_key"].to_numpy()[np.diff(bucket_ids, prepend=0) > 0]


def _compute_range_totals(keys_df: DataFrame, boundaries: np.ndarray) -> pd.DataFrame:
    """Return exact totals for each non-empty range, in key order."""
    aggs = to_columns(
        "sum(size) AS bytes",
        "count(*) AS records",
        "min(shard_key) AS low",
        "max(shard_key) AS high",
    )
    return (
        keys_df.groupBy(_range_index(boundaries))
        .agg(*aggs)
        .toArrow()
        .sort_by("range_no")
        .to_pandas()
    )


def _compute_balanced_ranges(keys_df: DataFrame, num_ranges: int) -> pd.DataFrame:
    """Split the keys into about `num_ranges` ranges. Only a range with a single key can remain oversized."""
    target_bytes = max((keys_df.agg(F.sum("size")).first()[0] or 0) / num_ranges, 1.0)
    # Initial boundaries fall between distinct texts, so duplicates are only split if their range is oversized.
    boundaries = np.unique(_sample_quantiles(keys_df, target_bytes, 0) & ~_ID_MASK)
    attempt = 0
    while True:
        ranges = _compute_range_totals(keys_df, boundaries)
        oversized = ranges[
            (ranges["bytes"] > _MAX_SKEW_FACTOR * target_bytes)
            & (ranges["low"] < ranges["high"])
        ]
        if oversized.empty:
            return ranges
        attempt += 1
        in_oversized = (
            _lookup_range_value(
                boundaries,
                np.isin(np.arange(len(boundaries) + 1), oversized["range_no"]),
            )
            == 1
        )
        new_boundaries = _sample_quantiles(
            keys_df.where(in_oversized), target_bytes, attempt
        )
        # Also bisect each oversized range, so the loop ends within 64 iterations regardless of the samples.
        midpoints = [
            (low + high + 1) // 2
            for low, high in zip(oversized["low"].tolist(), oversized["high"].tolist())
        ]
        boundaries = np.unique(np.concatenate([boundaries, new_boundaries, midpoints]))


def assign_shards(
    records: DataFrame, shards: int, ranges_per_shard: int = 256
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it to rows with the columns of `build_keyed_records`.

    Shards and slots follow key order. A shard's byte size differs from the mean by at most 2 / `ranges_per_shard` of
    the mean, or by the size of the largest record. Slots are numbered per range, so no task sorts a whole shard.
    Duplicate texts are adjacent, and a large group of them spans several shards.

    Every row gets a unique slot, even if its `doc_id` is null or duplicated. Rows with the same id and text count as
    one large record for balancing. With fewer records than shards, some shards stay empty. Existing `shard` and `slot`
    columns are replaced.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    ranges = _compute_balanced_ranges(
        materialize(records.select("shard_key", "size")), shards * ranges_per_shard
    )
    byte_midpoints = ranges["bytes"].cumsum() - ranges["bytes"] / 2
    shard_ids = (byte_midpoints * shards // max(ranges["bytes"].sum(), 1)).clip(
        upper=shards - 1
    )
    first_slot = ranges["records"].groupby(shard_ids).cumsum() - ranges["records"]
    boundaries = ranges["low"].to_numpy()[1:]
    assigned_df = records.select(
        struct("*").alias("record"),
        _range_index(boundaries),
        _lookup_range_value(boundaries, shard_ids.to_numpy())
        .cast("INT")
        .alias("shard"),
        _lookup_range_value(boundaries, first_slot.to_numpy()).alias("first_slot"),
    ).withColumn("record", col("record").dropFields("shard", "slot"))
    row_number_expr = "row_number() OVER (PARTITION BY range_no ORDER BY record.shard_key, record.doc_id)"
    return assigned_df.selectExpr(
        "record.*", "shard", f"first_slot + {row_number_expr} - 1 AS slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    assigned_df = assign_shards(build_keyed_records(docs), shards).select(
        "shard", "slot", "doc_id", "text"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.options(**RAW_LOCAL_FS_OPTIONS).partitionBy("shard").parquet(path)
