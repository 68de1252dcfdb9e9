"""Helpers to read corpus tables and tokenizer files, map over texts, and filter by id with minimal shuffling."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import ragged_to_binary, strings_to_ragged
from hazeline.operators.components import connected_components
from hazeline.sources.tables import table_path

# Maximum number of ids to broadcast, which caps the hash table at about 50 MB.
BROADCAST_IDS = 1_000_000

# At this chunk size, a default Arrow batch of 10,000 rows holds 2 MB of text.
_TEXT_CHUNK_BYTES = 200

Batches = Iterator[pa.RecordBatch]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document marked as high quality in the `labels` table."""
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def read_tokenizer_file(filename: str, path: str | None = None) -> bytes:
    """Read `path`, defaulting to `filename` in `TOKENIZER_DIR`. The contents reach executors in task closures."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], filename)
    ).read_bytes()


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any extra expressions."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "coalesce(CAST(text AS STRING), '') AS text",
        *extra_exprs,
    )


def _reassemble_texts(batches: Batches) -> Batches:
    """Concatenate consecutive chunks into full texts, buffering any text that spans batches until its last chunk."""
    pending_batches = []
    for batch in batches:
        pending_batches.append(batch)
        if batch["is_last"].true_count:
            chunks = (
                pa.Table.from_batches(pending_batches).combine_chunks().to_batches()[0]
            )
            ends = np.flatnonzero(chunks["is_last"].to_numpy(zero_copy_only=False)) + 1
            data, offsets = strings_to_ragged(chunks["strip"])
            texts = ragged_to_binary(data, offsets[np.append(0, ends)]).view(
                pa.string()
            )
            pending_batches = [chunks.slice(ends[-1])]
            yield pa.record_batch(
                {"doc_id": chunks["doc_id"].take(ends - 1), "text": texts}
            )


def map_texts(
    texts_df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over `doc_id` and the full, non-null `text`, in batches of a few MB plus their first text.

    By default Spark sends up to 64 MB of text per batch, with several copies in the Python worker and off-heap. Its
    batch size setting only takes effect when the caller runs an action, so texts are sent as small chunks instead.
    """
    start_expr = (
        f"explode(sequence(1, greatest(length(data), 1), {_TEXT_CHUNK_BYTES})) AS start"
    )
    exploded_df = texts_df.selectExpr(
        "doc_id", "CAST(text AS BINARY) AS data"
    ).selectExpr("*", start_expr)
    is_last_expr = f"length(data) - start < {_TEXT_CHUNK_BYTES} AS is_last"
    chunks_df = exploded_df.selectExpr(
        "doc_id", f"substring(data, start, {_TEXT_CHUNK_BYTES}) AS strip", is_last_expr
    )
    return chunks_df.mapInArrow(
        lambda batches: func(_reassemble_texts(batches)), schema
    )


class IdSet:
    """A materialized, counted set of the distinct non-null ids in a DataFrame with a single integer column.

    Sets of up to `BROADCAST_IDS` ids are broadcast to avoid shuffling wide rows. Larger sets use a sort-merge join.
    Both strategies give the same result.
    """

    def __init__(self, ids: DataFrame) -> None:
        distinct_ids_df = materialize(ids.toDF("chosen_id").dropna().distinct())
        self.size = distinct_ids_df.count()
        self._ids = distinct_ids_df.hint(
            "broadcast" if self.size <= BROADCAST_IDS else "merge"
        ).alias("chosen")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        return df.alias("given").join(
            self._ids, expr(f"given.{column} = chosen.chosen_id"), how
        )

    def keep(self, df: DataFrame, column: str = "doc_id") -> DataFrame:
        """Return the rows whose id is in the set (semi join)."""
        return self._join(df, column, "left_semi") if self.size else df.limit(0)

    def drop(self, df: DataFrame, column: str = "doc_id") -> DataFrame:
        """Return the rows whose id is null or not in the set (anti join)."""
        return self._join(df, column, "left_anti") if self.size else df


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the greatest row per non-null id (the first column). Only rows with duplicate ids are shuffled."""
    key = df.columns[0]
    non_null_df = df.dropna(subset=key)
    duplicate_ids = IdSet(
        non_null_df.groupBy(key).count().filter("count > 1").select(key)
    )
    deduplicated_df = (
        duplicate_ids.keep(non_null_df, key)
        .groupBy(key)
        .agg(*to_columns("max(struct(*)) AS row"))
        .select("row.*")
    )
    return duplicate_ids.drop(non_null_df, key).union(deduplicated_df)


def assign_component_ids(edges_df: DataFrame, id_column: str) -> DataFrame:
    """Label each node linked to another by a (`source`, `target`) edge with its component's min id, `component_id`."""
    members_df = materialize(connected_components(edges_df))
    component_ids_df = members_df.groupBy("component").agg(
        *to_columns("min(node) AS component_id")
    )
    return join_without_broadcast(
        members_df, component_ids_df, ["component"]
    ).selectExpr(f"node AS {id_column}", "component_id")
