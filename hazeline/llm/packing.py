"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks whose lengths follow the binary representation of its token count. Each chunk is a
training sequence, and sequences of equal length form a bucket, so none crosses a document boundary or needs padding.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hazeline.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    strings_to_ragged,
    dictionary_encode_segments,
    is_whitespace,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices,
    span_indices,
    lists_to_ragged,
)
from hazeline.llm.corpus import map_texts, select_texts, read_tokenizer_file

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)

# Each task caches words in 2**20 slots (about 50 MB). The byte and token ID limits per word are exclusive.
_SLOT_BITS, _SLOT_BYTES, _SLOT_IDS = 20, 24, 12

# Batch words into phrases, because the overhead of a tokenizer call is about the cost of encoding one word.
_WORDS_PER_PHRASE = 64


def _is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that precede a non-whitespace character in the same text."""
    next_bytes = data[1:]
    # In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
    may_be_whitespace = (
        is_whitespace(next_bytes)
        | (next_bytes == 0xC2)
        | (next_bytes >= 0xE1) & (next_bytes <= 0xE3)
    )
    is_start = data == 0x20
    is_start[:-1] &= ~may_be_whitespace
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def _fixed_width_word_keys(words: pa.BinaryArray) -> np.ndarray:
    """Pack each word's leading bytes and length into a row of uint64s. Keys are unique for words that fit in a slot."""
    data, offsets = strings_to_ragged(words)
    sizes = np.minimum(np.diff(offsets), _SLOT_BYTES)
    windows = np.ndarray(
        len(data), f"V{_SLOT_BYTES}", np.pad(data, (0, _SLOT_BYTES)), strides=(1,)
    )
    keys = windows[offsets[:-1]].view(np.uint8).reshape(-1, _SLOT_BYTES)
    keys *= np.tri(_SLOT_BYTES + 1, _SLOT_BYTES, -1, np.uint8).take(sizes, axis=0)
    keys[:, -1] = sizes
    return keys.view(np.uint64)


class _WordEncoder:
    """A byte-level BPE encoder with a direct-mapped word cache, which calls the tokenizer only on cache misses.

    Such a tokenizer always splits before a space that precedes a non-whitespace character, and between a letter and a
    non-letter, so pre-splitting there doesn't change the token IDs. A new word evicts only the entry in its own slot,
    so frequent words tend to stay cached regardless of the number of rare words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Each character of a byte-level token represents one byte.
        self._sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self._keys = np.zeros((1 << _SLOT_BITS, _SLOT_BYTES // 8), np.uint64)
        # The last column stores the number of valid token IDs in the row.
        self._ids = np.zeros(
            (1 << _SLOT_BITS, _SLOT_IDS), np.min_scalar_type(len(self._sizes))
        )

    def _learn(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise words and return their token IDs as a ragged array.

        Words are concatenated only where the tokenizer would split anyway, and their boundaries are recovered from
        token byte lengths.
        """
        data, offsets = strings_to_ragged(words)
        continues_phrase = _is_word_start(data, offsets)[offsets[:-1]] & (
            np.arange(len(words)) % _WORDS_PER_PHRASE > 0
        )
        phrases = (
            ragged_to_binary(data, offsets[np.append(~continues_phrase, True)])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([phrase], add_special_tokens=False)[0].ids
            for phrase in phrases
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token IDs, tokenising cache misses and caching those that fit in a slot."""
        keys = _fixed_width_word_keys(distinct_words)
        slots = (
            reduce(lambda acc, key_part: mix64(acc + key_part), keys.T, 0)
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        cached = self._ids.take(slots, axis=0)
        misses = np.flatnonzero(
            reduce(np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T)
        )
        ids, offsets = self._learn(distinct_words.take(misses))
        starts = np.arange(len(cached)) * _SLOT_IDS
        lengths = cached[:, -1].astype(np.int64)
        starts[misses], lengths[misses] = cached.size + offsets[:-1], np.diff(offsets)
        ids = np.concatenate([cached.ravel(), ids])

        cacheable = misses[
            (lengths[misses] < _SLOT_IDS)
            & (keys.view(np.uint8)[misses, -1] < _SLOT_BYTES)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        entries = ids.take(starts[to_cache, None] + np.arange(_SLOT_IDS), mode="clip")
        entries[:, -1] = lengths[to_cache]
        self._keys[target_slots], self._ids[target_slots] = keys[to_cache], entries
        return ragged_to_lists(
            ids[span_indices(starts, lengths)], lengths_to_offsets(lengths)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise texts and return their token IDs as a ragged array."""
        data, offsets = strings_to_ragged(texts)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = _is_word_start(data, offsets)[1:] | is_letter[:-1] & ~is_letter[
            1:
        ] & (data[1:] < 0x80)
        distinct_words, word_indices, word_offsets = dictionary_encode_segments(
            data, offsets, is_boundary
        )
        ids, token_offsets = lists_to_ragged(
            self._look_up(distinct_words).take(word_indices)
        )
        return ids, token_offsets[np.searchsorted(word_offsets, offsets)]


def _load_byte_level_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a byte-level tokenizer without its special tokens, so that their literal strings encode as ordinary text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or config.get("normalizer")
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "Packing needs a byte-level BPE tokenizer without normaliser, prefix space or added words"
        )
    return Tokenizer.from_str(
        json.dumps(config | {"added_tokens": [], "truncation": None, "padding": None})
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = _WordEncoder(tokenizer.value)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in slices(batches, limit=2 << 20):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        sequence_counts = doc_lengths[:, None] // bucket_lengths
        sequence_counts[:, 1:] &= 1
        lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), sequence_counts.ravel()
        )
        doc_indices = offsets_to_row_indices(
            lengths_to_offsets(sequence_counts.sum(axis=1))
        )
        sequence_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": sequence_offsets[:-1]
                - lengths_to_offsets(doc_lengths)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": ragged_to_binary(ids, sequence_offsets),
            }
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
    lanes: int = 65_536,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split it into sequences with power-of-two lengths, longest first.

    Returns one row per sequence with `doc_id`, `start` and `length` (within the document's `doc_tokens` tokens), `ids`
    (little-endian uint32) and their checksum `ids_crc32`, `bucket` (log2 of the length) and a unique `sequence_id`.
    Each bucket is hash-partitioned into `lanes` shards that are numbered independently, so no task holds a whole bucket.
    Sequence IDs are non-contiguous, independent of input partitioning, and pseudo-randomly ordered within a bucket.

    Null or empty text yields one sequence containing only `end_id`. Special token strings are encoded as ordinary text,
    and invalid UTF-8 bytes are replaced with U+FFFD. Rows with a null or duplicate `doc_id` are packed normally.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer = _load_byte_level_tokenizer(
        read_tokenizer_file("byte_bpe_50k.json", tokenizer_path)
    )
    # A tokenizer never releases all its memory, so broadcast it to load it once per worker rather than once per task.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    decompose = partial(
        _tokenize_and_split,
        tokenizer=broadcast_tokenizer,
        max_length=max_length,
        end_id=end_id,
    )
    texts = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    sequences = map_texts(texts, decompose, _PIECES_SCHEMA).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )
    sharded = sequences.selectExpr(
        "*",
        "bit_count(length - 1) AS bucket",
        f"pmod(xxhash64(doc_id, start, ids_crc32), {lanes}) AS lane",
    )
    row_index_expr = "row_number() OVER (PARTITION BY bucket, lane ORDER BY ids_crc32, doc_id, start, doc_tokens) - 1L"
    sequence_id_expr = (
        f"(({row_index_expr}) * {lanes} + lane) * {max_length.bit_length()} + bucket"
    )
    return sharded.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        f"{sequence_id_expr} AS sequence_id",
        "bucket",
        "ids",
    )
