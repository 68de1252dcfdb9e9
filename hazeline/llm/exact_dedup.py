"""Exact deduplication: counting quotient filters find candidate duplicates, and a byte comparison confirms them.

Each task counts its documents' fingerprints in one filter per fingerprint range. The filters for a range are merged
losslessly, and only documents whose fingerprint occurs more than once have their texts shuffled and compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import to_columns
from hazeline.llm import quotient_filter
from hazeline.llm.corpus import IdSet, select_texts
from hazeline.llm.quotient_filter import QuotientFilter

# Most whitespace is spaces, which a literal replace removes much faster than a regex.
_NORMALIZED_CONTENT_EXPR = (
    r"regexp_replace(replace(text, ' ', ''), '[\\x09-\\x0D]', '') AS content"
)

# Bound the filter size by limiting the Arrow batches a task processes at a time and the fingerprints per range.
_BATCHES_PER_CHUNK = 200
_FINGERPRINTS_PER_RANGE = 1_000_000
_MIN_RANGE_BITS = 4


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build quotient filters over the low `bits` of the fingerprints, one for each value of the remaining high bits."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        all_fingerprints = (
            pa.Table.from_batches(chunk)["fingerprint"].to_numpy().view(np.uint64)
        )
        fingerprints, counts = np.unique(all_fingerprints, return_counts=True)
        range_ids, starts = np.unique(fingerprints >> bits, return_index=True)
        partitions = zip(
            range_ids.tolist(),
            np.split(fingerprints % (1 << bits), starts[1:]),
            np.split(counts, starts[1:]),
        )
        rows = [
            {
                "range_no": range_id,
                **QuotientFilter.build(low_bits, range_counts, bits)._asdict(),
            }
            for range_id, low_bits, range_counts in partitions
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_repeated_fingerprints(
    fingerprints_df: DataFrame, fingerprint_bits: int
) -> DataFrame:
    """Return the fingerprints with a count above one in the merged filters."""
    bits = fingerprint_bits - max(
        (fingerprints_df.count() // _FINGERPRINTS_PER_RANGE).bit_length(),
        _MIN_RANGE_BITS,
    )
    if bits < 1:
        raise ValueError(
            f"Fingerprints of {fingerprint_bits} bits are too short for so many documents"
        )

    def merge_filters(group: pa.Table) -> pa.Table:
        filters = (
            QuotientFilter(**row) for row in group.drop_columns("range_no").to_pylist()
        )
        low_bits, counts = QuotientFilter.merge(filters, bits).contents()
        return pa.table(
            {
                "fingerprint": (
                    low_bits[counts > 1] | group["range_no"][0].as_py() << bits
                ).view(np.int64)
            }
        )

    schema = StructType.fromDDL(f"range_no BIGINT, {quotient_filter.SCHEMA}")
    build_filters = partial(_build_filters, bits=bits, schema=to_arrow_schema(schema))
    filters_df = fingerprints_df.select("fingerprint").mapInArrow(build_filters, schema)
    return filters_df.groupBy("range_no").applyInArrow(
        merge_filters, "fingerprint BIGINT"
    )


def _compute_fingerprints(
    docs: DataFrame, fingerprint_bits: int, *extra_exprs: str
) -> DataFrame:
    """Materialize `doc_id`, `fingerprint` and any `extra_exprs` over `content` for every row with a non-null id."""
    normalized_df = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .selectExpr("doc_id", _NORMALIZED_CONTENT_EXPR)
    )
    fingerprint_expr = (
        f"shiftrightunsigned(xxhash64(content), {64 - fingerprint_bits}) AS fingerprint"
    )
    return materialize(
        normalized_df.selectExpr("doc_id", fingerprint_expr, *extra_exprs)
    )


def _find_candidate_ids(fingerprints_df: DataFrame, fingerprint_bits: int) -> IdSet:
    """Return the ids of documents that share a fingerprint and so need their texts compared."""
    repeated_df = _find_repeated_fingerprints(fingerprints_df, fingerprint_bits)
    return IdSet(
        join_without_broadcast(
            fingerprints_df, repeated_df, ["fingerprint"], "left_semi"
        ).select("doc_id")
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after removing spaces, tabs and line breaks.

    Returns for each row: `doc_id`, `keep_id` (the id of the group's longest original text, with ties broken by smallest
    id), `group_size`, `kept`, and the `text_sha256` of the text without whitespace. Grouping compares the actual bytes,
    so shorter fingerprints cost more comparisons but never change the result. Duplicates are counted within each task
    before any shuffle, and the joins split skewed groups.

    Null, empty and whitespace-only texts form one group. Rows with a null `doc_id` are dropped. Repeated rows each
    count toward `group_size` and each get the result for their id.
    """
    digest_expr = "sha2(content, 256) AS text_sha256"
    fingerprints_df = _compute_fingerprints(docs, fingerprint_bits, digest_expr)
    candidate_ids = _find_candidate_ids(fingerprints_df, fingerprint_bits)

    candidates_df = candidate_ids.keep(select_texts(docs)).selectExpr(
        "doc_id", "-length(text) AS shortness", _NORMALIZED_CONTENT_EXPR
    )
    groups_df = candidates_df.groupBy("content").agg(
        *to_columns(
            "min(struct(shortness, doc_id)).doc_id AS keep_id", "count(*) AS group_size"
        )
    )
    verified_df = join_without_broadcast(
        candidates_df, groups_df.selectExpr("*", digest_expr), ["content"]
    ).drop("content", "shortness")
    unique_df = candidate_ids.drop(fingerprints_df).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )
    return unique_df.unionByName(verified_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Keep one full row per `find_exact_duplicates` group, preferring the longest text, then the smallest id.

    Each task pre-aggregates to its best row per group before the shuffle. Rows that share an id are compared by their
    own texts; among rows with the same id and text, an arbitrary one is kept. Rows with a null id are all kept.
    """
    candidate_ids = _find_candidate_ids(
        _compute_fingerprints(docs, fingerprint_bits), fingerprint_bits
    )
    rank_expr = "struct(-length(text), doc_id, xxhash64(text)) AS rank"
    candidates_df = select_texts(
        candidate_ids.keep(docs), "struct(*) AS row"
    ).selectExpr("row", rank_expr, _NORMALIZED_CONTENT_EXPR)
    deduplicated_df = candidates_df.groupBy("content").agg(
        *to_columns("min_by(row, rank) AS row")
    )
    return candidate_ids.drop(docs).union(deduplicated_df.select("row.*"))
