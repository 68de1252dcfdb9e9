"""Executor-side array utilities: Arrow batch slicing, ragged arrays, hashing and word splitting.

A ragged array is a flat array of values plus `offsets`, which holds each row's start followed by the last row's end.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each with a total weight below `limit` excluding its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `limit` bytes of `column` each, preserving row order and never splitting a row."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused, and both the Arrow and system allocators would retain the task's peak memory.
    batch = None
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array, wrapping on 64-bit overflow."""
    return np.diff(lengths_to_offsets(values)[offsets])


def strings_to_ragged(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array without nulls to a ragged byte array."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array, treating null lists as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def ragged_to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split texts between adjacent bytes wherever `split_mask` is set, and dictionary-encode the segments.

    Returns the distinct segments, each segment's dictionary index, and the segment offsets in `data`.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    encoded = ragged_to_binary(data, segment_offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), segment_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end positions of whitespace-delimited words, and each text's offset into those arrays."""
    is_word_byte = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte lanes, each mixed with its distance from the end of the word."""
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lane_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(lane_counts)
    lane_starts = np.repeat(starts - 8 * offsets[:-1], lane_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = (np.repeat(ends, lane_counts) - lane_starts).view(np.uint64)
    lane_values = uint64_windows[lane_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return row_sums(
        mix64(mix64(lane_values) + remaining_bytes).view(np.int64), offsets
    ).view(np.uint64)
