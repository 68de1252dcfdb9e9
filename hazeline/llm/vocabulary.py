"""Word tokenization for the language models: frequent words get their own token, and others get a word-shape token.

Shapes preserve features that distinguish prose from junk, such as capitals, digits and trailing symbols. A single token
for all out-of-vocabulary words would make junk the easiest text to predict. The `spelling` module scores the actual
bytes of these words.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hazeline.llm.arrays import strings_to_ragged, find_words, hash_words, slices

# Token id layout: padding, begin and end of text, positions in a run of repeated words, word shapes, then words.
PADDING, BEGIN, END = range(3)
_FIRST_RUN, _FIRST_SHAPE, _FIRST_WORD = 3, 64, 320

_CAPITAL, _DIGIT, _SYMBOL, _WIDE = 1, 2, 4, 8

# Inclusive lower bounds, in bytes, of the word-length buckets used in shapes.
_WORD_LENGTH_BOUNDS = (3, 5, 7, 9, 12, 16, 24)


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[0x21:0x7F], byte_classes[0x80:] = _SYMBOL, _WIDE
    for (first, last), byte_class in {b"az": 0, b"AZ": _CAPITAL, b"09": _DIGIT}.items():
        byte_classes[first : last + 1] = byte_class
    return byte_classes


def _compute_word_shapes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a shape id (0-255) per word, encoding case and digits, symbol positions, non-ASCII bytes and length."""
    byte_classes = _build_byte_class_table()[data]
    first = byte_classes[starts]
    last = byte_classes[ends - 1]
    next_to_last = byte_classes[np.maximum(ends - 2, starts)]
    byte_classes[starts] = 0
    rest_flags = np.bitwise_or.reduceat(byte_classes, starts)
    word_flags = first | rest_flags
    letter_codes = np.where(
        word_flags & _DIGIT, 3, np.where(rest_flags & _CAPITAL, 2, first & _CAPITAL)
    )
    symbol_codes = np.where(
        last & _SYMBOL, np.where(next_to_last & _SYMBOL, 3, 2), word_flags & _SYMBOL > 0
    )
    length_buckets = np.digitize(
        np.arange(_WORD_LENGTH_BOUNDS[-1] + 1), _WORD_LENGTH_BOUNDS
    ).take(ends - starts, mode="clip")
    return letter_codes << 6 | symbol_codes << 4 | word_flags & _WIDE | length_buckets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_batch_words(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = strings_to_ragged(batch["text"])
        starts, ends, _ = find_words(data, offsets)
        return hash_words(data, starts, ends).view(np.int64)

    for group in batched(map(hash_batch_words, slices(batches)), 16):
        word_hashes, counts = np.unique(np.concatenate(group), return_counts=True)
        yield pa.record_batch({"word": word_hashes, "count": counts})


class TokenizedTexts(NamedTuple):
    """A batch of texts as a ragged array of `tokens`, with each word's start and end byte offset in `data`."""

    tokens: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def shaped(self) -> np.ndarray:
        """Return the indices of the shape tokens, which represent out-of-vocabulary words."""
        return np.flatnonzero(
            (self.tokens >= _FIRST_SHAPE) & (self.tokens < _FIRST_WORD)
        )


class Vocabulary:
    """Maps each whitespace-delimited word to a token id below `size`. Words are looked up by hash."""

    def __init__(self, word_hashes: np.ndarray, size: int) -> None:
        self._words = pd.Index(word_hashes)
        self.size = size

    @classmethod
    def count(cls, texts: DataFrame, size: int | None = None) -> Self:
        """Build a vocabulary of the words that recur in the `text` column, or the most frequent that fit in `size` tokens.

        Words that occur only once map to shape tokens, from which a model learns where to expect unseen words.
        """
        if size is not None and not _FIRST_WORD < size <= 1 << 15:
            raise ValueError(
                f"A vocabulary has more than {_FIRST_WORD} tokens and at most {1 << 15}, not {size}"
            )
        partial_counts_df = texts.select("text").mapInArrow(
            _count_words, "word BIGINT, count BIGINT"
        )
        word_counts_df = (
            partial_counts_df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        if size is None:
            recurring_words = word_counts_df.toArrow().sort_by(
                [("count", "descending"), ("word", "ascending")]
            )
            return cls(
                recurring_words["word"].to_numpy(), _FIRST_WORD + len(recurring_words)
            )
        top_words = (
            word_counts_df.orderBy(desc("count"), "word")
            .limit(size - _FIRST_WORD)
            .toArrow()
        )
        return cls(top_words["word"].to_numpy(), size)

    def encode(
        self, texts: pa.Array, mark_runs: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts with `read` and return only the ragged array of tokens and offsets."""
        return self.read(texts, mark_runs)[:2]

    def read(self, texts: pa.Array, mark_runs: bool = False) -> TokenizedTexts:
        """Tokenize the texts, keeping each word's byte span.

        With `mark_runs`, the third and later consecutive occurrences of a word are encoded by their position in the
        run, which a model with a short context could not otherwise see.
        """
        data, offsets = strings_to_ragged(texts)
        starts, ends, token_offsets = find_words(data, offsets)
        hashes = hash_words(data, starts, ends).view(np.int64)
        ranks = self._words.get_indexer(hashes)
        tokens = np.where(
            ranks >= 0,
            _FIRST_WORD + ranks,
            _FIRST_SHAPE + _compute_word_shapes(data, starts, ends),
        )
        if mark_runs:
            is_run_start = np.ones(len(tokens) + 1, bool)
            is_run_start[1:-1] = hashes[1:] != hashes[:-1]
            is_run_start[token_offsets] = True
            positions = np.arange(len(tokens))
            repeat_index = (
                positions - np.maximum.accumulate(positions * is_run_start[:-1]) - 2
            )
            tokens = np.where(
                repeat_index >= 0,
                np.minimum(_FIRST_RUN + repeat_index, _FIRST_SHAPE - 1),
                tokens,
            )
        return TokenizedTexts(tokens, token_offsets, data, starts, ends)
