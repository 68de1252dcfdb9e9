"""Sample SentencePiece segmentations with forward filtering and backward sampling (Kudo, 2018), and decode them.

The possible segmentations of a text form a lattice. The forward pass sums the weights of all paths to each position,
and the backward pass samples one path from the end, one piece at a time. If a byte pair occurs in no piece, it is
always a piece boundary, so the lattice splits there into independent words. The forward pass runs once per distinct
word in a batch slice, and each occurrence is sampled independently.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from hazeline.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    strings_to_ragged,
    dictionary_encode_segments,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices,
    span_indices,
    lists_to_ragged,
)
from hazeline.llm.corpus import select_texts, read_tokenizer_file

# Probabilities are fixed-point integers at this scale, so a sample never depends on the other texts in its slice.
_PROBABILITY_SCALE = 1 << 32


class _Lattice(NamedTuple):
    """A segmentation lattice with edges grouped by end node. Node 0 is the start of every word.

    `bounds` holds cumulative probabilities per node. Sampling picks the first edge whose bound exceeds the random draw.
    """

    word_ends: np.ndarray
    first_edges: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """An array-backed SentencePiece vocabulary with byte fallback. A path's weight is `probability ** alpha`.

    Unigram scores are used as log-probabilities. BPE models only provide ranks, which are converted to probabilities
    with Zipf's law. Text is never normalised.
    """

    def __init__(self, path: str | None = None, alpha: float = 0.5) -> None:
        model = SentencePieceProcessor(
            model_proto=read_tokenizer_file("piece_bpe_32k.model", path)
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            idx
            for idx in range(len(model))
            if not any(check(idx) for check in special_checks)
        ]
        piece_texts = {
            idx: model.id_to_piece(idx).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            for idx in normal_ids
        }
        piece_bytes = {idx: text.encode() for idx, text in piece_texts.items()}
        all_piece_bytes = piece_bytes | {
            idx: bytes([byte]) for byte, idx in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [all_piece_bytes.get(idx, b"") for idx in range(len(model))]
        )
        self._lengths = pc.binary_length(self.spellings).to_numpy()
        self._is_character = np.array(
            [len(piece_texts.get(idx, "")) == 1 for idx in range(len(model))]
        )

        scores = np.array([model.get_score(idx) for idx in normal_ids])
        if np.array_equal(scores, scores.round()):
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.log_weights = np.zeros(len(model))
        self.log_weights[normal_ids] = alpha * scores
        self._index(piece_bytes)

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the piece trie (transition n leads to state n + 1) and a mask of byte pairs that occur in no piece."""
        transitions, terminal_states = {}, {}
        self._parts = np.ones(1 << 16, bool)
        for piece_id, piece in piece_bytes.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states[state] = piece_id
        self._parts[
            [
                left << 8 | right
                for piece in piece_bytes.values()
                for left, right in pairwise(piece)
            ]
        ] = False
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminal_states)] = list(terminal_states.values())

    def _matches(
        self, data: np.ndarray, is_word_end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last-byte positions and ids of all piece matches in the words, longest first.

        The final entry holds the byte fallback for characters that have no piece of their own.
        """
        matches, covered = [], np.zeros(len(data), bool)
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(positions):
            states = self._steps.get_indexer(states << 8 | data[positions]) + 1
            matched = np.flatnonzero((pieces := self._piece_at[states]) >= 0)
            matches.append((positions[matched], pieces[matched]))
            char_ends = positions[matched[self._is_character[pieces[matched]]]]
            covered[char_ends[:, None] - np.arange(len(matches))] = True
            active = np.flatnonzero((states > 0) & ~is_word_end[positions])
            positions = positions[active] + 1
            states = states[active]
        return [
            *reversed(matches),
            (np.flatnonzero(~covered), self.byte_ids[data[~covered]]),
        ]

    def _filter_forward(self, words: pa.Array) -> _Lattice:
        """Build the lattice for `words` and run the forward pass.

        Nodes are numbered by their depth within the word, so each depth is processed in one vectorised step.
        """
        data, offsets = strings_to_ragged(words)
        depths = span_indices(np.zeros(len(words), np.int64), np.diff(offsets))
        matches = self._matches(data, np.roll(depths, -1) == 0)
        match_counts = np.bincount(
            np.concatenate([match_ends for match_ends, _ in matches]),
            minlength=len(data),
        )
        reachable = np.flatnonzero(match_counts)
        nodes = np.zeros(len(data), np.int32)
        reachable = reachable[
            np.argsort(
                depths[reachable].astype(np.min_scalar_type(depths.max(initial=0))),
                kind="stable",
            )
        ]
        nodes[reachable] = np.arange(1, len(reachable) + 1)
        prev_nodes = np.where(depths > 0, np.roll(nodes, 1), 0)
        in_degree = np.concatenate([[0], match_counts[reachable]])
        first_edges = lengths_to_offsets(in_degree)
        (origins, ids), next_edge = (
            np.empty((2, first_edges[-1]), np.int32),
            first_edges.copy(),
        )
        for match_ends, pieces in matches:
            edges = next_edge[end_nodes := nodes[match_ends]]
            origins[edges], ids[edges], next_edge[end_nodes] = (
                prev_nodes[match_ends - self._lengths[pieces] + 1],
                pieces,
                edges + 1,
            )

        log_forward = np.zeros(len(in_degree))
        bounds = np.empty(len(ids), np.int64)
        for low, high in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depths[reachable])) + 1).tolist()
        ):
            edges = slice(first_edges[low], first_edges[high])
            counts = in_degree[low:high]
            group_starts = first_edges[low:high] - edges.start
            path_scores = log_forward[origins[edges]] + self.log_weights[ids[edges]]
            max_scores = np.maximum.reduceat(path_scores, group_starts)
            weights = np.exp(path_scores - max_scores.repeat(counts))
            totals = np.add.reduceat(weights, group_starts)
            log_forward[low:high] = max_scores + np.log(totals)
            cumulative = lengths_to_offsets(
                (weights * (_PROBABILITY_SCALE / totals).repeat(counts)).astype(
                    np.int64
                )
            )
            bounds[edges] = cumulative[1:] - cumulative[group_starts].repeat(counts)
        bounds[first_edges[2:] - 1] = _PROBABILITY_SCALE
        return _Lattice(nodes[offsets[1:] - 1], first_edges, origins, ids, bounds)

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text. As in SentencePiece, non-empty texts are prefixed with a space.

        The random draw at each position depends only on the text's seed and that position.
        """
        data, offsets = strings_to_ragged(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 0x20)
        offsets = offsets + lengths_to_offsets(non_empty)
        unique_words, word_ids, word_offsets = dictionary_encode_segments(
            data, offsets, self._parts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        lattice = self._filter_forward(unique_words)
        sampled_ids = np.full(len(data), -1, np.int32)
        base_seeds = (seeds - offsets[:-1])[
            offsets_to_row_indices(np.searchsorted(word_offsets, offsets))
        ]
        nodes = lattice.word_ends[word_ids]
        positions = word_offsets[1:] - 1
        while len(nodes):
            draws = (mix64((base_seeds + positions).view(np.uint64)) >> 32).view(
                np.int64
            )
            edges = lattice.first_edges[nodes]
            pending = np.flatnonzero(draws >= lattice.bounds[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[draws[pending] >= lattice.bounds[next_edges]]
            sampled_ids[positions] = pieces = lattice.pieces[edges]
            active = np.flatnonzero(nodes := lattice.origins[edges])
            nodes = nodes[active]
            base_seeds = base_seeds[active]
            positions = positions[active] - self._lengths[pieces[active]]
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return ragged_to_lists(
            sampled_ids[piece_ends], np.searchsorted(piece_ends, offsets)
        )

    def decode(self, piece_ids: pa.Array) -> pa.BinaryArray:
        """Decode each list of ids to bytes and strip one leading space. Control pieces produce no output."""
        ids, list_offsets = lists_to_ragged(piece_ids)
        data, piece_offsets = strings_to_ragged(self.spellings.take(ids))
        offsets = piece_offsets[list_offsets]
        has_leading_space = (np.diff(offsets) > 0) & (
            np.pad(data, (0, 1))[offsets[:-1]] == 0x20
        )
        return ragged_to_binary(
            np.delete(data, offsets[:-1][has_leading_space]),
            offsets - lengths_to_offsets(has_leading_space),
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=2 << 20):
        ids = model.sample(batch["text"], batch["seed"].to_numpy())
        lossless = pc.equal(model.decode(ids), batch["text"].cast(pa.binary()))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "piece_ids": ids, "lossless": lossless}
        )


def sample_pieces(docs: DataFrame, model: PieceModel, epoch: int = 0) -> DataFrame:
    """Sample one segmentation per document, without a shuffle.

    Returns `doc_id`, `piece_ids` and `lossless`, which is true if the pieces decode back to the original bytes.
    Sampling is seeded by `doc_id` and `epoch`, so results are deterministic across task retries and repartitioning,
    and change with the epoch. Null or empty text yields no pieces. Duplicate rows get identical pieces, and rows with
    a null id share one seed.
    """
    texts_df = select_texts(docs, f"xxhash64(BIGINT(doc_id), {epoch}L) AS seed")
    return texts_df.mapInArrow(
        partial(_encode_batches, model=model),
        "doc_id BIGINT, piece_ids ARRAY<INT>, lossless BOOLEAN",
    )


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of piece ids to text. A null list becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    @arrow_udf("BINARY")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return make_valid_utf8(decode_udf(piece_ids).cast("STRING"))
