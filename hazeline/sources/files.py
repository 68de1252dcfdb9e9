"""Readers for directories with large numbers of small files, such as one or more per station.

Spark holds the full file listing on the driver. To bound its size, a directory is read in sequential batches of
top-level entries, so only a limited number of stations is listed at a time. Following Spark's convention, names that
start with `_` or `.` are treated as metadata and skipped.

Whole-file reads from a mounted filesystem need no driver-side listing: executors list and read the files directly.
"""

import math
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import (
    entries,
    escape_glob,
    mounted_path,
    materialize,
    materialize_all,
)
from hazeline.frames import get_parallelism
from hazeline.functions.sql import array_of, to_columns, literal

SLICE_ENTRIES = 2000

# A listing of this many paths takes a few tens of megabytes.
_MAX_BROADCAST_PATHS = 100_000

# A task flushes its buffered file contents once they reach this many bytes.
_BATCH_BYTES = 8 << 20


def _iter_glob_batches(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield batches of glob patterns that cover `folder`, or the folder's own pattern if it is empty."""
    visible_paths = (
        path
        for path in entries(spark, folder)
        if not path.rpartition("/")[2].startswith(("_", "."))
    )
    batches = batched(map(escape_glob, visible_paths), SLICE_ENTRIES)
    yield list(next(batches, [escape_glob(folder)]))
    yield from map(list, batches)


def read_in_batches(
    spark: SparkSession, folder: str, read_batch: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Apply `read_batch` to each batch of the folder's entries and materialize the union as a table with few files."""
    return materialize_all(map(read_batch, _iter_glob_batches(spark, folder)))


def _read_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def _list_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file under a mounted directory with its path (`place`) and mtime (`millis`, null for empty files)."""

    def expand_paths(
        batches: Iterator[pa.RecordBatch], depth: float, is_root: bool = False
    ) -> Iterator[pa.RecordBatch]:
        def is_data_entry(name: bytes) -> bool:
            is_marker = name.startswith(b"_") and (is_root or b"=" not in name)
            return not (
                is_marker or name.startswith(b".") or name.endswith(b"._COPYING_")
            )

        def walk(path: bytes, remaining_depth: float) -> Iterator[bytes]:
            if not remaining_depth or not os.path.isdir(path):
                yield path
                return
            with os.scandir(path) as children:
                for child in children:
                    if is_data_entry(child.name) and (
                        child.is_file() or child.is_dir()
                    ):
                        yield from walk(child.path, remaining_depth - 1)

        all_paths = (
            path
            for batch in batches
            for parent in batch["place"].to_pylist()
            for path in walk(parent, depth)
        )
        for paths in batched(all_paths, SLICE_ENTRIES):
            mtimes_ms = [
                stat.st_mtime_ns // 1_000_000 if stat.st_size else None
                for stat in map(os.stat, paths)
            ]
            yield pa.record_batch(
                {
                    "place": pa.array(paths, pa.binary()),
                    "millis": pa.array(mtimes_ms, pa.int64()),
                }
            )

    schema = "place BINARY, millis BIGINT"
    root_df = spark.range(1, numPartitions=1).selectExpr(
        f"binary({literal(root)}) AS place"
    )
    listing_df = root_df.mapInArrow(
        partial(expand_paths, depth=1, is_root=True), schema
    )
    # Repartition the second directory level too, to avoid skew when one station has a large number of runs.
    for depth in (1, math.inf):
        listing_df = listing_df.repartition(
            get_parallelism(root_df), "place"
        ).mapInArrow(partial(expand_paths, depth=depth), schema)
    return materialize(listing_df)


def _assign_file_ids(listing_df: DataFrame) -> DataFrame:
    """Add a consecutive `file_id` from 1, ordered by modification time and path, using per-partition offsets."""
    sorted_df = listing_df.orderBy("millis", "place")
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS task", "monotonically_increasing_id() AS turn"
        )
    )
    partition_stats = (
        indexed_df.groupBy("task")
        .agg(*to_columns("min(turn) AS first", "count(*) AS files"))
        .orderBy("task")
        .collect()
    )
    start_ids = accumulate((row.files for row in partition_stats), initial=1)
    offsets = {
        row.task: start_id - row.first
        for row, start_id in zip(partition_stats, start_ids)
    }
    offsets_expr = array_of(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return indexed_df.selectExpr(
        "place", "millis", f"turn + {offsets_expr}[task] AS file_id"
    )


def _read_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["place"].to_pylist(), 1):
                with open(path, "rb", buffering=0) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    listing_df = _assign_file_ids(_list_mounted_files(spark, root))
    files_df = listing_df.repartition(get_parallelism(listing_df), "place").mapInArrow(
        read_contents, "place BINARY, millis BIGINT, file_id BIGINT, content BINARY"
    )
    return materialize(
        files_df.selectExpr(
            "'file:' || make_valid_utf8(string(place)) AS path",
            "make_valid_utf8(string(content)) AS text",
            "timestamp_millis(millis) AS written_at",
            "file_id",
        )
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` into a row with `file_id`, `path`, `written_at` and the full `text`.

    Within a top-level entry, `file_id` is ordered by modification time, then path. Spark's readers skip zero-byte
    files, so those are recovered from the listing with an empty `text` and a null `written_at`.
    """
    if root := mounted_path(spark, folder):
        return _read_mounted_files(spark, root)
    id_offset = 0

    def read_batch(paths: list[str]) -> DataFrame:
        nonlocal id_offset
        files_df = _read_binary_files(spark, paths)
        urls = pa.table({"url": pa.array(files_df.inputFiles(), pa.string())})
        path_template = (
            "regexp_replace(url_decode(replace({}, '+', '%2B')), ':/+', ':/') AS path"
        )
        non_empty_df = files_df.selectExpr(
            path_template.format("_metadata.file_path"),
            "modificationTime AS written_at",
            "content",
        )
        metadata_df = (
            spark.createDataFrame(urls)
            .selectExpr(path_template.format("url"))
            .join(non_empty_df.drop("content"), "path", "left")
        )
        listing_df = metadata_df.selectExpr(
            "*",
            f"{id_offset}L + row_number() OVER (ORDER BY written_at, path) AS file_id",
        )
        id_offset += len(urls)
        join_hint = "broadcast" if len(urls) <= _MAX_BROADCAST_PATHS else "merge"
        texts_df = non_empty_df.selectExpr(
            "path", "make_valid_utf8(string(content)) AS text"
        ).join(listing_df.hint(join_hint), "path")
        return texts_df.unionByName(
            listing_df.filter("written_at IS NULL").selectExpr("*", "'' AS text")
        )

    return read_in_batches(spark, folder, read_batch)


def compute_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the file count and a digest of file paths, sizes and modification times, used to detect input changes."""
    file_count = digest = 0
    for paths in _iter_glob_batches(spark, path):
        files_df = _read_binary_files(spark, paths)
        file_count += len(files_df.inputFiles())
        digest ^= (
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0
        )
    return [file_count, digest]
