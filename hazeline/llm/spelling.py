"""A byte trigram model that the language models use to score the spelling of out-of-vocabulary words.

Trigrams are interpolated with bigrams, unigrams and the uniform distribution (Witten and Bell, 1991), so every word has
a non-zero probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import (
    strings_to_ragged,
    find_words,
    lengths_to_offsets,
    row_sums,
    slices,
    span_indices,
)
from hazeline.llm.vocabulary import TokenizedTexts

# Words never contain a space, so it serves as both the start and end marker.
_BOUNDARY_BYTE = 0x20

# Weights are fixed-point integers with this many units per nat, so sums don't depend on how texts are batched.
_FIXED_POINT_SCALE = 1 << 20


def _extract_trigrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two-byte context and the byte at each word position, end markers included, plus the word offsets."""
    lengths = ends - starts + 1
    offsets = lengths_to_offsets(lengths)
    padded = np.full(offsets[-1] + 2, _BOUNDARY_BYTE, np.int32)
    padded[2:] = data.take(span_indices(starts, lengths), mode="clip")
    padded[offsets + 1] = _BOUNDARY_BYTE
    contexts = padded[:-2] << 8 | padded[1:-1]
    contexts[offsets[:-1]] = _BOUNDARY_BYTE << 8 | _BOUNDARY_BYTE
    return contexts, padded[2:], offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def encode_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = strings_to_ragged(batch["text"])
        contexts, next_bytes, _ = _extract_trigrams(
            data, *find_words(data, offsets)[:2]
        )
        return contexts << 8 | next_bytes

    for group in batched(map(encode_trigrams, slices(batches)), 4):
        trigrams, counts = np.unique(np.concatenate(group), return_counts=True)
        yield pa.record_batch({"gram": trigrams, "n": counts})


def _interpolate(
    rows: np.ndarray,
    next_bytes: np.ndarray,
    counts: np.ndarray,
    lower_order: np.ndarray,
) -> np.ndarray:
    """Return the Witten-Bell smoothed next-byte distribution for each row of `lower_order`.

    The more distinct bytes follow a context, the more weight the lower-order distribution gets.
    """
    count_table = np.bincount(rows << 8 | next_bytes, counts, lower_order.size).reshape(
        lower_order.shape
    )
    num_distinct = np.maximum(np.count_nonzero(count_table, axis=1, keepdims=True), 1)
    return (count_table + num_distinct * lower_order) / (
        count_table.sum(axis=1, keepdims=True) + num_distinct
    )


@dataclass(frozen=True)
class SpellingModel:
    """A byte trigram model. `rows` maps each two-byte context to its row of next-byte log-probabilities in `weights`."""

    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame) -> Self:
        """Fit the model on all words in the `text` column. If there are none, all log-probabilities are zero."""
        partial_counts_df = texts.select("text").mapInArrow(
            _count_trigrams, "gram INT, n BIGINT"
        )
        totals = (
            partial_counts_df.groupBy("gram").agg(*to_columns("sum(n) AS n")).toArrow()
        )
        rows = np.arange(1 << 16, dtype=np.int32) & 0xFF
        if not len(totals):
            return cls(rows, np.zeros((256, 256), np.int32))
        (contexts, next_bytes), counts = (
            np.divmod(totals["gram"].to_numpy(), 256),
            totals["n"].to_numpy(),
        )
        unique_contexts, context_indices = np.unique(contexts, return_inverse=True)
        unigram_probs = _interpolate(
            np.zeros_like(contexts), next_bytes, counts, np.full((1, 256), 1 / 256)
        )
        bigram_probs = _interpolate(
            contexts & 0xFF, next_bytes, counts, unigram_probs.repeat(256, axis=0)
        )
        trigram_probs = _interpolate(
            context_indices, next_bytes, counts, bigram_probs[unique_contexts & 0xFF]
        )
        rows[unique_contexts] = 256 + np.arange(len(unique_contexts))
        return cls(
            rows,
            np.rint(
                np.log(np.vstack([bigram_probs, trigram_probs])) * _FIXED_POINT_SCALE
            ).astype(np.int32),
        )

    def log_probabilities(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each text's total spelling log-probability, in nats, over the words encoded as shape tokens."""
        oov_indices = tokenized.shaped()
        contexts, next_bytes, offsets = _extract_trigrams(
            tokenized.data, tokenized.starts[oov_indices], tokenized.ends[oov_indices]
        )
        weights = self.weights.take(self.rows.take(contexts) << 8 | next_bytes)
        return (
            row_sums(weights, offsets[np.searchsorted(oov_indices, tokenized.offsets)])
            / _FIXED_POINT_SCALE
        )
