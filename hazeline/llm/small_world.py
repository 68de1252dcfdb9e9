"""A per-shard hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018), built and searched in batches.

A vector within the similarity threshold of an existing node is assigned to that node's ball (its cluster of near
duplicates) instead of becoming a node. A large group of near duplicates therefore takes a single beam entry and can't
displace other candidates. A ball is a candidate for a query if, by the triangle inequality on angles, one of its
members could meet the threshold.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

# Maximum links per node and layer, links created per inserted node, and the beam width used to find them.
MAX_DEGREE = 32
_LINKS_PER_INSERT = 16
_BUILD_BEAM_WIDTH = 48

_UPPER_LAYER_BEAM_WIDTH = 4
_MAX_BATCH_SIZE = 512

# A beam entry packs the distance, the node id and an expanded flag into one integer that sorts nearest first.
_NO_ENTRY = np.iinfo(np.int64).max


def _encode_entries(
    similarities: np.ndarray, nodes: np.ndarray, valid: np.ndarray
) -> np.ndarray:
    distances = (2 - similarities).view(np.int32).astype(np.int64)
    return np.where(valid, distances << 32 | nodes << 1, _NO_ENTRY)


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    """Return each entry's node id, or -1 for an empty entry."""
    return entries.astype(np.int32) >> 1


def _decode_similarities(entries: np.ndarray) -> np.ndarray:
    """Return each entry's cosine similarity, or NaN for an empty entry."""
    return 2 - (entries >> 32).astype(np.int32).view(np.float32)


@dataclass
class HnswIndex:
    """An HNSW index over unit `vectors`.

    `balls` maps each vector to the node at the centre of its ball. `layers` holds one adjacency table per layer, padded
    with -1. The vectors arrive in random order, so each layer can simply hold the first sixteenth of the layer below.
    """

    vectors: np.ndarray
    balls: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> Self:
        """Build the index by inserting the vectors in batches that grow with the graph."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > MAX_DEGREE:
            layer_sizes.append(layer_sizes[-1] // _LINKS_PER_INSERT)
        layers = [np.full((size, MAX_DEGREE), -1, np.int32) for size in layer_sizes]
        index = cls(vectors, np.arange(len(vectors), dtype=np.int32), layers)
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 4 + 1, _MAX_BATCH_SIZE),
                    len(vectors),
                ),
                dtype=np.int32,
            )
            index._insert(batch, threshold)
            num_inserted += len(batch)
        return index

    def _score(
        self, queries: np.ndarray, nodes: np.ndarray, valid: np.ndarray
    ) -> np.ndarray:
        return _encode_entries(
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
            nodes,
            valid,
        )

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search for all queries in lockstep, until every entry in each beam has been expanded."""
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        entry_points = entry_points[:, :beam_width]
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points == _NO_ENTRY, entry_points, entry_points & ~1
        )
        # The first element of each query's row represents the padding node -1, which is marked visited up front.
        visited = np.zeros(len(queries) * (len(links) + 1), bool)
        row_offsets = np.arange(len(queries)) * (len(links) + 1) + 1
        visited[row_offsets - 1] = visited[
            row_offsets[:, None] + _decode_nodes(entry_points)
        ] = True
        active = np.arange(len(queries))
        while len(active := active[(beams[active] & 1).min(axis=1) == 0]):
            active_beams = beams[active]
            rows = np.arange(len(active))
            candidates = []
            for cols in np.argsort(
                (active_beams & 1).astype(bool), axis=1, kind="stable"
            )[:, : beam_width // 8 + 1].T:
                best = active_beams[rows, cols]
                active_beams[rows, cols] = best | 1
                neighbours = links[np.maximum(_decode_nodes(best), 0)]
                flat_indices = row_offsets[active, None] + neighbours
                candidates.append(
                    self._score(queries[active], neighbours, ~visited[flat_indices])
                )
                visited[flat_indices] = True
            beams[active] = np.sort(
                np.concatenate([active_beams, *candidates], axis=1), axis=1
            )[:, :beam_width]
        return beams

    def _descend(self, queries: np.ndarray, beam_widths: list[int]) -> list[np.ndarray]:
        """Search top-down, seeding each layer from the one above. Return each layer's entries, lowest layer first."""
        layer_results = [
            self._score(queries, np.zeros((len(queries), 1), np.int32), np.True_)
        ]
        for links, beam_width in zip(reversed(self.layers), reversed(beam_widths)):
            layer_results.append(
                self._search_layer(links, queries, layer_results[-1], beam_width)
            )
        return layer_results[:0:-1]

    def _diverse(self, entries: np.ndarray) -> np.ndarray:
        """Select neighbours, preferring those closer to the new node than to any already selected, then the nearest."""
        nodes = _decode_nodes(entries)
        similarities = _decode_similarities(entries)
        candidate_vectors = self.vectors[nodes]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        selected = nodes >= 0
        for col in range(nodes.shape[1]):
            selected[:, col + 1 :] &= ~(
                selected[:, col, None] & dominates[:, col, col + 1 :]
            )
        return np.take_along_axis(
            nodes,
            np.argsort(~selected, axis=1, kind="stable")[:, :_LINKS_PER_INSERT],
            axis=1,
        )

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links from the neighbours to the new nodes, keeping each node's `MAX_DEGREE` nearest."""
        targets = neighbours[neighbours >= 0]
        sources = new_nodes[np.nonzero(neighbours >= 0)[0]]
        while len(targets):
            nodes, first_indices = np.unique(targets, return_index=True)
            candidates = np.column_stack([links[nodes], sources[first_indices]])
            links[nodes] = _decode_nodes(
                np.sort(
                    self._score(self.vectors[nodes], candidates, candidates >= 0),
                    axis=1,
                )[:, :MAX_DEGREE]
            )
            targets = np.delete(targets, first_indices)
            sources = np.delete(sources, first_indices)

    def _insert(self, batch: np.ndarray, threshold: float) -> None:
        vectors = self.vectors[batch]
        layer_results = self._descend(
            vectors,
            [
                _BUILD_BEAM_WIDTH if batch[0] < len(links) else _UPPER_LAYER_BEAM_WIDTH
                for links in self.layers
            ],
        )
        nearest = layer_results[0][:, 0]
        batch_similarities = vectors @ vectors.T
        is_node = _decode_similarities(nearest) < threshold
        self.balls[batch[~is_node]] = _decode_nodes(nearest[~is_node])
        matches_earlier = np.tril(batch_similarities >= threshold, -1)
        for row in np.flatnonzero(is_node & matches_earlier.any(axis=1)):
            if (matching_nodes := matches_earlier[row] & is_node).any():
                self.balls[batch[row]], is_node[row] = (
                    batch[matching_nodes.argmax()],
                    False,
                )
        for links, entries in zip(self.layers, layer_results):
            rows = np.flatnonzero(is_node & (batch < len(links)))
            batch_entries = _encode_entries(
                batch_similarities[np.ix_(rows, rows)],
                batch[rows],
                rows[:, None] != rows,
            )
            neighbours = self._diverse(
                np.sort(np.concatenate([entries[rows], batch_entries], axis=1), axis=1)[
                    :, :_BUILD_BEAM_WIDTH
                ]
            )
            links[batch[rows], : neighbours.shape[1]] = neighbours
            self._link_back(links, batch[rows], neighbours)

    def search(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, ball) pairs where the ball may contain a vector with cosine similarity of at least `threshold`.

        If candidate balls fill more than half of a query's beam, there may be more, so the query is retried with twice
        the beam width. Once the beam could hold the whole shard, the search falls back to brute force.
        """
        min_member_similarity = np.ones(len(self.vectors), np.float32)
        np.minimum.at(
            min_member_similarity,
            self.balls,
            np.einsum("ij,ij->i", self.vectors, self.vectors[self.balls]),
        )
        # A tolerance of 0.01 radians covers float32 rounding error.
        ball_thresholds = np.cos(
            np.minimum(
                math.acos(threshold)
                + np.arccos(min_member_similarity.clip(-1, 1))
                + 0.01,
                math.pi,
            )
        )
        pairs = []
        batch_size = min(
            _MAX_BATCH_SIZE, (4 << 20) // min(beam_width, len(self.vectors)) + 1
        )
        for offset in range(0, len(queries), batch_size):
            query_batch = queries[offset : offset + batch_size]
            if beam_width >= len(self.vectors):
                rows, balls = np.nonzero(
                    (query_batch @ self.vectors.T >= ball_thresholds)
                    & (self.balls == np.arange(len(self.balls)))
                )
                pairs.append((offset + rows, balls))
                continue
            entries = self._descend(
                query_batch,
                [beam_width] + [_UPPER_LAYER_BEAM_WIDTH] * (len(self.layers) - 1),
            )[0]
            hits = (
                _decode_similarities(entries) >= ball_thresholds[_decode_nodes(entries)]
            )
            if len(retry_rows := np.flatnonzero(2 * hits.sum(axis=1) > beam_width)):
                rows, balls = self.search(
                    query_batch[retry_rows], threshold, 2 * beam_width
                )
                pairs.append((offset + retry_rows[rows], balls))
                hits[retry_rows] = False
            pairs.append((offset + np.nonzero(hits)[0], _decode_nodes(entries)[hits]))
        rows, balls = map(np.concatenate, zip(*pairs))
        return rows, balls
