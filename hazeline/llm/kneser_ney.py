"""Distributed training and scoring of an interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

An n-gram is stored as a sequence of four-byte token ids. The n-gram table is sharded by the last two tokens (Brants et
al., 2007), so an n-gram is co-located with all its suffixes except the unigram. Every word that occurs more than once
in the training text is a token. Any other word is predicted as its word shape, with an added cost for its spelling.

Backing off incurs the backoff weights of a token's context, which are stored in the previous token's shard. Each
n-gram's weight is therefore its gain over backing off, plus its own backoff weight as a context for the next token. A
text's log-probability is then exactly the sum of the weights of all known n-grams in it, and every shard can compute
its partial sum independently. Unigram weights are summed by the task that reads the text.

For training, n-grams are partitioned by their second-to-last token, which also co-locates all that share a context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from hazeline.folders import materialize
from hazeline.frames import repartition_and_group, repartition_by_keys, union_all
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    slices,
)
from hazeline.llm.spelling import SpellingModel
from hazeline.llm.vocabulary import BEGIN, END, PADDING, Vocabulary, TokenizedTexts

_TOKEN_BYTES = 4

# Bytes of training text per training partition.
_PARTITION_BYTES = 1 << 21

# Bloom filter size, a prime. False positives increase shuffle volume but do not change the result.
_BLOOM_FILTER_BITS = 67_108_859
_BLOOM_FILTER_BLOCKS = 16

# Weights are fixed-point integers with this many units per nat, so sums do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Each shard is replicated once per this many documents. The lane acts as a salt, splitting even the shard that holds
# the most frequent bigram.
_LANE_DOCUMENTS = 100_000

_MESSAGE_SCHEMA = "shard INT, lane INT, grams BINARY, weights BINARY, pairs BINARY, doc_ids BINARY, totals BINARY"
_TOTAL_FIELDS = ("weight", "n_grams", "n_bytes", "spelling")


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model, consisting of unigram weights and a table of higher-order n-grams.

    Each table row packs many `grams` and their `weights`. If an n-gram is listed twice, its weights are summed.
    `marks` is a Bloom filter: an n-gram whose bit is unset is not in the table, so its shard lookup can be skipped.
    """

    vocabulary: Vocabulary
    order: int
    unigrams: np.ndarray
    grams: DataFrame
    marks: np.ndarray
    spelling: SpellingModel


def _extract_ngrams(
    tokenized: TokenizedTexts, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded n-grams ending at each text's BEGIN marker, tokens and END marker, as a ragged array of rows."""
    offsets = tokenized.offsets
    prefix = [PADDING] * (order - 1) + [BEGIN]
    insert_positions = np.column_stack([*[offsets[:-1]] * order, offsets[1:]]).ravel()
    padded_tokens = np.insert(
        tokenized.tokens.astype(np.int32),
        insert_positions,
        np.tile([*prefix, END], len(offsets) - 1),
    )
    end_positions = np.flatnonzero(padded_tokens != PADDING)
    ngrams = np.column_stack(
        [padded_tokens[end_positions - lag] for lag in reversed(range(order))]
    )
    return ngrams, offsets + 2 * np.arange(len(offsets))


def _group_by_partition(
    partition_ids: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct partition ids and the indices at which each occurs. The input must be non-empty."""
    sort_order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[sort_order], return_index=True)
    return unique_ids.astype(np.int32), np.split(sort_order, starts[1:])


def _bigram_key_base(vocabulary: Vocabulary, shards: int) -> int:
    """Return a radix above all token ids that is not a multiple of `shards`, so both tokens affect a bigram's shard."""
    return vocabulary.size + (vocabulary.size % shards == 0)


def _encode_last_bigram(ngrams: np.ndarray, base: int) -> np.ndarray:
    """Encode the last two tokens of each n-gram (one per column) as a single integer key."""
    return ngrams[-2].astype(np.int64) * base + ngrams[-1]


def _unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams (one per column), returning the unique n-grams and the inverse indices."""
    inverse = np.zeros(ngrams.shape[1], np.int64)
    for tokens in ngrams[::-1]:
        keys, inverse = np.unique(inverse << 32 | tokens, return_inverse=True)
    distinct = np.empty((len(ngrams), len(keys)), ngrams.dtype)
    distinct[:, inverse] = ngrams
    return distinct, inverse


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, order: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ngrams, _ = _extract_ngrams(
            vocabulary.read(batch["text"], mark_runs=True), order
        )
        training_ngrams = ngrams[ngrams[:, -1] != BEGIN]
        partition_ids, index_groups = _group_by_partition(
            training_ngrams[:, -2] % parts
        )
        yield pa.record_batch(
            {
                "part": partition_ids,
                "grams": [
                    _compress_ints(training_ngrams[indices].T, _TOKEN_BYTES)
                    for indices in index_groups
                ],
            }
        )


def _adjusted_counts(
    partition: pa.Table, order: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n from 1 up, return the distinct n-grams, their adjusted counts, and each (n+1)-gram's suffix index.

    The adjusted count is the continuation count (the number of distinct preceding tokens), or the raw count if the
    n-gram cannot be extended to the left.
    """
    ngrams = _decompress_ngrams(partition["grams"].to_pylist(), order)
    sizes = np.count_nonzero(ngrams != PADDING, axis=0)
    levels = []
    longer_ngrams = ngrams[:, :0]
    for size in range(order, 0, -1):
        distinct, inverse = _unique_ngrams(
            np.hstack([longer_ngrams[-size:], ngrams[-size:, sizes == size]])
        )
        levels.append(
            (distinct, np.bincount(inverse), inverse[: longer_ngrams.shape[1]])
        )
        longer_ngrams = distinct
    return levels[::-1]


def _compute_unigrams_and_discounts(
    parts: GroupedData, order: int, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjusted unigram counts and, for each n from 1 up, the discounts for counts of 0, 1, 2 and 3+."""

    def count_partition(partition: pa.Table) -> pa.Table:
        (token_ids, counts, _), *higher_orders = _adjusted_counts(partition, order)
        counts_of_counts = [
            np.count_nonzero(level_counts == n)
            for _, level_counts, _ in higher_orders
            for n in (1, 2, 3, 4)
        ]
        return pa.table(
            {
                "place": np.append(
                    token_ids, vocabulary_size + np.arange(len(counts_of_counts))
                ),
                "n": np.append(counts, counts_of_counts),
            }
        )

    totals = (
        parts.applyInArrow(count_partition, "place BIGINT, n BIGINT")
        .groupBy("place")
        .agg(*to_columns("sum(n) AS n"))
        .toArrow()
    )
    dense_totals = np.zeros(vocabulary_size + 4 * (order - 1), np.int64)
    dense_totals[totals["place"].to_numpy()] = totals["n"].to_numpy()
    counts = dense_totals[:vocabulary_size]
    counts_of_counts = [
        [np.count_nonzero(counts == n) for n in (1, 2, 3, 4)],
        *dense_totals[vocabulary_size:].reshape(-1, 4).tolist(),
    ]
    return counts, np.array(
        [(0, *estimate_discounts(frequencies)) for frequencies in counts_of_counts]
    )


def _compute_ngram_weights(
    parts: GroupedData, order: int, unigram_probs: np.ndarray, discounts: np.ndarray
) -> DataFrame:
    """Compute each n-gram's gain over backing off and each context's backoff weight, packed into rows by `size`."""

    def compute_weights(partition: pa.Table) -> pa.Table:
        (token_ids, _, suffix_indices), *higher_orders = _adjusted_counts(
            partition, order
        )
        probs, rows = unigram_probs[token_ids[0]], []
        for ngrams, counts, next_suffix_indices in higher_orders:
            if not len(counts):
                break
            contexts, context_indices = _unique_ngrams(ngrams[:-1])
            ngram_discounts = discounts[len(ngrams) - 1].take(counts, mode="clip")
            context_totals = np.bincount(context_indices, counts)
            backoff_weights = (
                np.bincount(context_indices, ngram_discounts) / context_totals
            )
            backoff_probs = backoff_weights[context_indices] * probs[suffix_indices]
            probs = (counts - ngram_discounts) / context_totals[
                context_indices
            ] + backoff_probs
            suffix_indices = next_suffix_indices
            for entries, factors in (
                (ngrams, probs / backoff_probs),
                (contexts, backoff_weights),
            ):
                padded = np.pad(
                    entries,
                    ((order - len(entries), 0), (0, 0)),
                    constant_values=PADDING,
                )
                weights = _compress_ints(np.rint(np.log(factors) * _FIXED_POINT_SCALE))
                rows.append(
                    {
                        "size": len(entries),
                        "grams": _compress_ints(padded, _TOKEN_BYTES),
                        "weights": weights,
                    }
                )
        return pa.Table.from_pylist(rows)

    return materialize(
        parts.applyInArrow(compute_weights, "size BIGINT, grams BINARY, weights BINARY")
    )


def _bloom_bit_positions(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram (one per column, without padding) to its Bloom filter bit position."""
    return reduce(
        lambda acc, tokens: (acc * 2_654_435_761 + tokens) % _BLOOM_FILTER_BITS,
        ngrams,
        np.int64(0),
    )


def _build_bloom_filter(weights_df: DataFrame, order: int) -> np.ndarray:
    """Build a Bloom filter over all n-grams and return it as a byte array."""
    shape = (_BLOOM_FILTER_BLOCKS, _BLOOM_FILTER_BITS // 8 // _BLOOM_FILTER_BLOCKS + 1)
    schema = "block BIGINT, bits BINARY"

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(shape, np.uint8)
        for row in (
            row for batch in slices(batches, "grams") for row in batch.to_pylist()
        ):
            bit_positions = _bloom_bit_positions(
                _decompress_ngrams([row["grams"]], order)[-row["size"] :]
            )
            np.bitwise_or.at(
                bits.ravel(),
                bit_positions >> 3,
                (1 << (bit_positions & 7)).astype(np.uint8),
            )
        yield pa.record_batch(
            {
                "block": np.arange(_BLOOM_FILTER_BLOCKS),
                "bits": [_compress_ints(block, 1) for block in bits],
            }
        )

    def merge_block(block: pa.Table) -> pa.Table:
        bits = reduce(
            np.bitwise_or,
            (
                _decompress_ints(compressed, 1)
                for compressed in block["bits"].to_pylist()
            ),
        )
        return pa.table(
            {"block": block["block"][:1], "bits": [_compress_ints(bits, 1)]}
        )

    merged_df = (
        weights_df.select("size", "grams")
        .mapInArrow(build_partial_filter, schema)
        .groupBy("block")
        .applyInArrow(merge_block, schema)
    )
    bloom_filter = np.zeros(shape, np.uint8)
    for row in merged_df.toArrow().to_pylist():
        bloom_filter[row["block"]] = _decompress_ints(row["bits"], 1)
    return bloom_filter.ravel()


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    base_discount = counts_of_counts[0] / (
        counts_of_counts[0] + 2 * counts_of_counts[1]
    )
    discounts = tuple(
        n - (n + 1) * base_discount * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def fit_kneser_ney(
    texts: DataFrame, order: int = 3, vocabulary_size: int | None = None
) -> KneserNeyModel:
    """Fit a model on the non-null `text` column. Empty input gives a uniform distribution over tokens."""
    if not 2 <= order <= 4:
        raise ValueError(f"The order must be 2, 3 or 4, not {order}")
    vocabulary = Vocabulary.count(texts, vocabulary_size)
    num_partitions = (
        texts.agg(*to_columns("sum(octet_length(text))")).first()[0] or 0
    ) // _PARTITION_BYTES + 1
    partition_ngrams = partial(
        _partition_ngrams, vocabulary=vocabulary, order=order, parts=num_partitions
    )
    partitions = repartition_and_group(
        texts.select("text").mapInArrow(partition_ngrams, "part INT, grams BINARY"),
        "part",
    )
    counts, discounts = _compute_unigrams_and_discounts(
        partitions, order, vocabulary.size
    )
    unigram_discounts = discounts[0].take(counts, mode="clip")
    unigram_probs = (
        (counts - unigram_discounts + unigram_discounts.mean()) / counts.sum()
        if counts.any()
        else np.full(len(counts), 1 / len(counts))
    )

    weights_df = _compute_ngram_weights(partitions, order, unigram_probs, discounts)
    unigrams = np.rint(np.log(unigram_probs) * _FIXED_POINT_SCALE).astype(np.int64)
    # The BEGIN marker is never predicted, so it contributes only its backoff weight.
    unigrams[BEGIN] = 0
    for row in weights_df.where("size = 1").toArrow().to_pylist():
        unigrams[_decompress_ngrams([row["grams"]], order)[-1]] += _decompress_ints(
            row["weights"]
        )
    higher_order_df = weights_df.where("size > 1")
    return KneserNeyModel(
        vocabulary,
        order,
        unigrams,
        higher_order_df.drop("size"),
        _build_bloom_filter(higher_order_df, order),
        SpellingModel.count(texts),
    )


def _compress_ints(values: np.ndarray, width: int = 8) -> bytes:
    """Compress `width`-byte integers one byte plane at a time, since their high bytes are nearly constant."""
    planes = (
        np.ascontiguousarray(values, f"<i{width}")
        .ravel()
        .view(np.uint8)
        .reshape(-1, width)
        .T
    )
    return planes.size.to_bytes(8) + b"".join(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def _decompress_ints(compressed: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd"), np.uint8
    )
    return planes.reshape(width, -1).T.copy().view(f"<i{width}").ravel()


def _decompress_ngrams(payloads: list[bytes], order: int) -> np.ndarray:
    """Decompress the payloads into a single array with one padded n-gram per column."""
    return np.hstack(
        [
            _decompress_ints(payload, _TOKEN_BYTES).reshape(order, -1)
            for payload in payloads
        ]
    )


def _route_ngrams_to_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    spelling: SpellingModel,
    unigrams: np.ndarray,
    marks: np.ndarray,
    order: int,
    shards: int,
    lanes: int,
) -> Iterator[pa.RecordBatch]:
    """For each slice of documents, yield one message per shard with the n-grams it may contain, plus one with `totals`.

    N-grams in a message are sorted by their last two tokens, so `pairs` is delta-encoded. `grams` holds the earlier
    tokens and each n-gram's delta-encoded index into `doc_ids`. `totals` holds the sums that need no shard lookup.
    """
    # A retried task must route each document to the same lane as before, even if its rows arrive in a different order.
    lane = TaskContext.get().partitionId() % lanes
    base = _bigram_key_base(vocabulary, shards)
    for batch in slices(batches):
        tokenized = vocabulary.read(batch["text"], mark_runs=True)
        byte_counts = row_sums(tokenized.ends - tokenized.starts + 1, tokenized.offsets)
        spelling_weights = np.rint(
            spelling.log_probabilities(tokenized) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        ngrams, offsets = _extract_ngrams(tokenized, order)
        totals = np.stack(
            [
                row_sums(unigrams[ngrams[:, -1]], offsets),
                np.diff(offsets),
                byte_counts,
                spelling_weights,
            ]
        )
        for size in range(order, 1, -1):
            bit_positions = _bloom_bit_positions(ngrams.T[-size:])
            ngrams[
                marks[bit_positions >> 3] >> (bit_positions & 7) & 1 == 0, : 1 - size
            ] = PADDING
        lookup_indices, doc_indices = np.flatnonzero(
            ngrams[:, -2] != PADDING
        ), offsets_to_row_indices(offsets)
        bigram_keys, shard_ids = np.divmod(_encode_last_bigram(ngrams.T, base), shards)
        lookup_indices = lookup_indices[
            np.lexsort(
                [
                    bigram_keys[lookup_indices],
                    shard_ids[lookup_indices].astype(np.uint16),
                ]
            )
        ]
        indices_by_shard = np.split(
            lookup_indices,
            np.searchsorted(shard_ids[lookup_indices], np.arange(1, shards)),
        )
        payloads = (
            np.vstack(
                [
                    ngrams[indices, :-2].T,
                    np.diff(doc_indices[indices], prepend=0) % len(batch),
                ]
            )
            for indices in indices_by_shard
        )
        yield pa.record_batch(
            {
                "shard": np.arange(shards + 1, dtype=np.int32),
                "lane": np.full(shards + 1, lane, np.int32),
                "grams": [
                    *(_compress_ints(payload, _TOKEN_BYTES) for payload in payloads),
                    b"",
                ],
                "weights": pa.nulls(shards + 1, pa.binary()),
                "pairs": [
                    *(
                        _compress_ints(np.diff(bigram_keys[indices], prepend=0))
                        for indices in indices_by_shard
                    ),
                    None,
                ],
                "doc_ids": [_compress_ints(batch["doc_id"].to_numpy())] * (shards + 1),
                "totals": [None] * shards + [_compress_ints(totals)],
            }
        )


def _shard_model(model: KneserNeyModel, shards: int) -> DataFrame:
    """Return one row per `shard`, with its distinct `grams` and their summed `weights`."""
    order = model.order
    base = _bigram_key_base(model.vocabulary, shards)
    schema = "shard INT, grams BINARY, weights BINARY"

    def decompress_rows(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = np.concatenate(
            [_decompress_ints(compressed) for compressed in rows["weights"].to_pylist()]
        )
        return _decompress_ngrams(rows["grams"].to_pylist(), order), weights

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, weights in map(decompress_rows, slices(batches, "grams")):
            shard_ids, index_groups = _group_by_partition(
                _encode_last_bigram(ngrams, base) % shards
            )
            compressed_ngrams = [
                _compress_ints(ngrams[:, indices], _TOKEN_BYTES)
                for indices in index_groups
            ]
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "grams": compressed_ngrams,
                    "weights": [
                        _compress_ints(weights[indices]) for indices in index_groups
                    ],
                }
            )

    def merge_shard(shard: pa.Table) -> pa.Table:
        ngrams, weights = decompress_rows(shard)
        distinct, inverse = _unique_ngrams(ngrams)
        compressed_columns = {
            "grams": [_compress_ints(distinct, _TOKEN_BYTES)],
            "weights": [_compress_ints(np.bincount(inverse, weights))],
        }
        return pa.table({"shard": shard["shard"][:1]} | compressed_columns)

    return repartition_and_group(
        model.grams.mapInArrow(split_by_shard, schema), "shard"
    ).applyInArrow(merge_shard, schema)


def _index_shard(
    ngrams: np.ndarray, weights: np.ndarray
) -> list[tuple[pd.Index, np.ndarray]]:
    """For each n from 2 up, return an index of the n-grams, keyed by suffix index and first token, and their weights."""
    levels = []
    suffix_indices = ngrams[-1].astype(np.int64)
    sizes = np.count_nonzero(ngrams != PADDING, axis=0)
    for size in range(2, len(ngrams) + 1):
        keys = suffix_indices << 32 | ngrams[-size]
        index = pd.Index(keys[sizes == size])
        levels.append((index, weights[sizes == size]))
        suffix_indices = index.get_indexer(keys)
    return levels


def _score_against_shards(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, base: int
) -> Iterator[pa.RecordBatch]:
    """Join messages to their model shard, which must precede them in the input, and sum the weights per document."""
    current_shard, levels = None, []
    for message in (
        row for batch in slices(batches, "grams") for row in batch.to_pylist()
    ):
        if message["weights"] is not None:
            levels.clear()
            levels += _index_shard(
                _decompress_ngrams([message["grams"]], order),
                _decompress_ints(message["weights"]),
            )
            current_shard = message["shard"]
            continue
        doc_ids = _decompress_ints(message["doc_ids"])
        totals = np.zeros((len(_TOTAL_FIELDS), len(doc_ids)), np.int64)
        if message["totals"] is not None:
            totals = _decompress_ints(message["totals"]).reshape(totals.shape)
        elif message["shard"] == current_shard:
            *earlier_tokens, doc_deltas = _decompress_ngrams(
                [message["grams"]], order - 1
            )
            previous_tokens, suffix_indices = np.divmod(
                np.cumsum(_decompress_ints(message["pairs"])) * shards + current_shard,
                base,
            )
            doc_indices = np.cumsum(doc_deltas) % len(doc_ids)
            matched = np.arange(len(suffix_indices))
            for tokens, (index, weights) in zip(
                [previous_tokens, *earlier_tokens[::-1]], levels
            ):
                suffix_indices = index.get_indexer(
                    suffix_indices << 32 | tokens[matched]
                )
                matched = matched[suffix_indices >= 0]
                suffix_indices = suffix_indices[suffix_indices >= 0]
                np.add.at(totals[0], doc_indices[matched], weights[suffix_indices])
        yield pa.record_batch(
            {"doc_id": doc_ids} | dict(zip(_TOTAL_FIELDS, totals))
        ).filter(totals.any(axis=0))


def perplexities(
    texts: DataFrame, model: KneserNeyModel, shards: int = 13
) -> DataFrame:
    """Compute each document's `n_tokens`, `log_probability` (in nats), `perplexity` and `byte_perplexity`.

    `log_probability` and `perplexity` score the token sequence, including the END marker. `byte_perplexity` scores the
    full text: it adds the spelling cost of out-of-vocabulary words and is normalized per byte, including terminators.

    `texts` must have a unique `doc_id` and a non-null `text`. A task holds one of the model's `shards` in memory at a
    time and streams the documents' n-grams against it. A prime number of shards gives the most even distribution.
    """
    lanes = texts.count() // _LANE_DOCUMENTS + 1
    route_ngrams = partial(
        _route_ngrams_to_shards,
        vocabulary=model.vocabulary,
        spelling=model.spelling,
        unigrams=model.unigrams,
        marks=model.marks,
        order=model.order,
        shards=shards,
        lanes=lanes,
    )
    lookups_df = texts.select("doc_id", "text").mapInArrow(
        route_ngrams, _MESSAGE_SCHEMA
    )
    replicated_model_df = _shard_model(model, shards).selectExpr(
        "*", f"explode(sequence(0, {lanes - 1})) AS lane"
    )
    copartitioned_df = repartition_by_keys(
        union_all([lookups_df, replicated_model_df]), "shard", "lane"
    ).sortWithinPartitions(*to_columns("shard", "weights IS NULL"))
    score_partition = partial(
        _score_against_shards,
        order=model.order,
        shards=shards,
        base=_bigram_key_base(model.vocabulary, shards),
    )
    partial_sums_df = copartitioned_df.mapInArrow(
        score_partition,
        ", ".join(f"{name} BIGINT" for name in ("doc_id", *_TOTAL_FIELDS)),
    )
    totals_df = partial_sums_df.groupBy("doc_id").agg(
        *to_columns(
            "sum(n_grams) - 2 AS n_tokens",
            f"sum(weight) / {_FIXED_POINT_SCALE} AS log_probability",
            f"exp(-sum(weight + spelling) / {_FIXED_POINT_SCALE} / (sum(n_bytes) + 1)) AS byte_perplexity",
        )
    )
    return totals_df.selectExpr(
        "*", "exp(-log_probability / (n_tokens + 1)) AS perplexity"
    )
