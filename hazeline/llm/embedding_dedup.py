"""Near-duplicate embedding detection using one HNSW index per shard and exact cosine verification.

Vectors are hash-partitioned by id into shards of bounded size, so a large group of duplicates is spread evenly.
Each pair of shards is processed in one task, where each side queries the other's index. The task counts every link for
both endpoints and emits only those counts and a spanning forest, never the pairs themselves. In a dense cluster, each
vector's similarity to the centroid verifies most links at once, so a tight group of duplicates has linear rather than
quadratic cost.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast, repartition_and_group
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import (
    ragged_to_lists,
    lengths_to_offsets,
    span_indices,
    lists_to_ragged,
)
from hazeline.llm.corpus import deduplicate_by_id, assign_component_ids
from hazeline.llm.small_world import MAX_DEGREE, HnswIndex
from hazeline.operators.components import label_components

log = logging.getLogger(__name__)

_INITIAL_BEAM_WIDTH = 16

# The recall audit uses every Nth query, plus synthetic probes just within the threshold angle of an indexed vector.
_AUDIT_STEP = 20
_AUDIT_PROBES = 300

# Approximate number of cosine similarities computed per block, and of links buffered before they are contracted.
_BLOCK_CELLS = 1 << 20

# Minimum ball size at which it pays off to find the ball's core.
_DENSE_BALL_SIZE = 32

# Safety margin, well above the rounding error of a double-precision cosine similarity.
_CORE_MARGIN = 1e-9

_LINK_RESULT_SCHEMA = (
    "vec_id BIGINT, n_links BIGINT, root BIGINT, beam BIGINT, recall DOUBLE"
)


def _rescale_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms. Scaling by powers of two avoids overflow without losing precision."""
    vectors = (
        lists_to_ragged(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _build_shard(table: pa.Table, threshold: float) -> pa.Table:
    """Build a shard's HNSW index and append it as the columns `node`, `ball` and `links` (all layers concatenated)."""
    table = table.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
    vectors, norms = _rescale_vectors(table)
    index = HnswIndex.build((vectors / norms[:, None]).astype(np.float32), threshold)
    node_ids = np.concatenate([np.arange(len(layer)) for layer in index.layers])
    links_by_node = np.concatenate(index.layers)[np.argsort(node_ids, kind="stable")]
    index_columns = {
        "node": np.arange(len(table), dtype=np.int32),
        "ball": index.balls,
        "links": ragged_to_lists(
            links_by_node.ravel(),
            lengths_to_offsets(np.bincount(node_ids) * MAX_DEGREE),
        ),
    }
    return pa.table(dict(zip(table.column_names, table.columns)) | index_columns)


class _Shard(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    graph: HnswIndex

    @classmethod
    def read(cls, table: pa.Table) -> Self:
        table = table.sort_by("node")
        (vectors, norms), (links, offsets) = _rescale_vectors(table), lists_to_ragged(
            table["links"]
        )
        adjacency = links.reshape(-1, MAX_DEGREE)
        starts = offsets[:-1] // MAX_DEGREE
        layer_counts = np.diff(offsets) // MAX_DEGREE
        layers = [
            adjacency[starts[layer_counts > level] + level]
            for level in range(layer_counts[0])
        ]
        index = HnswIndex(
            (vectors / norms[:, None]).astype(np.float32),
            table["ball"].to_numpy(),
            layers,
        )
        return cls(table["vec_id"].to_numpy(), vectors, norms, index)


def _make_probe_queries(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Rotate sampled vectors by just under the threshold angle, giving the hardest queries that still have a match."""
    rng = np.random.default_rng(0)
    samples = vectors[rng.integers(len(vectors), size=_AUDIT_PROBES)]
    orthogonal = rng.normal(size=samples.shape)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    angle = 0.99 * math.acos(threshold)
    return (math.cos(angle) * samples + math.sin(angle) * orthogonal).astype(np.float32)


def _tune_beam_width(
    index: HnswIndex, queries: np.ndarray, threshold: float, min_recall: float
) -> tuple[int, float]:
    """Double the beam width until audited recall against brute force reaches `min_recall`. Return the width and recall."""
    audit_queries = np.concatenate(
        [queries[::_AUDIT_STEP], _make_probe_queries(index.vectors, threshold)]
    )
    index_size = len(index.vectors)
    exact_matches = []
    block_size = _BLOCK_CELLS // index_size + 1
    for start in range(0, len(audit_queries), block_size):
        query_rows, neighbors = np.nonzero(
            audit_queries[start : start + block_size] @ index.vectors.T >= threshold
        )
        exact_matches.append(
            np.unique((start + query_rows) * index_size + index.balls[neighbors])
        )
    ground_truth = np.concatenate(exact_matches)
    beam_width = _INITIAL_BEAM_WIDTH
    while True:
        query_rows, balls = index.search(audit_queries, threshold, beam_width)
        recall = (
            np.isin(ground_truth, query_rows * index_size + balls).mean()
            if len(ground_truth)
            else 1.0
        )
        if recall >= min_recall or beam_width >= index_size:
            return beam_width, recall
        beam_width *= 2


class _LinkAccumulator:
    """Track per-vector link counts and connected components. A link is recorded only when source < target."""

    def __init__(self, size: int) -> None:
        self.counts = np.zeros(size, np.int64)
        self._roots = np.arange(size)
        self._pending, self._held = [], 0

    def contract(self) -> np.ndarray:
        """Merge the buffered links and return the smallest index in each vector's component."""
        if self._pending:
            edges = self._roots[np.concatenate(self._pending, axis=1)]
            self._roots, self._pending, self._held = (
                label_components(len(self._roots), *edges)[self._roots],
                [],
                0,
            )
        return self._roots

    def _connect(self, sources: np.ndarray, targets: np.ndarray) -> None:
        self._pending.append(np.stack([sources, targets]))
        self._held += len(sources)
        if self._held > _BLOCK_CELLS:
            self.contract()

    def add(
        self, sources: np.ndarray, targets: np.ndarray, is_similar: np.ndarray
    ) -> None:
        """Link the pairs selected by the boolean matrix `is_similar`."""
        is_linked = is_similar & (sources[:, None] < targets)
        self.counts[sources] += is_linked.sum(axis=1)
        self.counts[targets] += is_linked.sum(axis=0)
        rows, columns = np.nonzero(
            is_linked & (self._roots[sources, None] != self._roots[targets])
        )
        self._connect(sources[rows], targets[columns])

    def add_all(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Link every source to every target without materializing the cross product."""
        sources = np.sort(sources)
        targets = np.sort(targets)
        out_degrees = len(targets) - targets.searchsorted(sources, "right")
        in_degrees = sources.searchsorted(targets)
        self.counts[sources] += out_degrees
        self.counts[targets] += in_degrees
        endpoints = np.concatenate([sources[out_degrees > 0], targets[in_degrees > 0]])
        self._connect(endpoints, endpoints[:1].repeat(len(endpoints)))


def _iter_candidate_blocks(
    left: _Shard, right: _Shard, ball_pairs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each left ball together with those of all right balls paired with it."""
    (left_rows, left_offsets), (right_rows, right_offsets) = (
        (
            np.argsort(shard.graph.balls),
            lengths_to_offsets(np.bincount(shard.graph.balls)),
        )
        for shard in (left, right)
    )
    left_balls, starts = np.unique(ball_pairs[:, 0], return_index=True)
    for ball, right_balls in zip(left_balls, np.split(ball_pairs[:, 1], starts[1:])):
        candidates = right_rows[
            span_indices(
                right_offsets[right_balls],
                right_offsets[right_balls + 1] - right_offsets[right_balls],
            )
        ]
        yield left_rows[left_offsets[ball] : left_offsets[ball + 1]], candidates


def _verify_links(
    left: _Shard, right: _Shard, ball_pairs: np.ndarray, threshold: float
) -> _LinkAccumulator:
    """Find all links between members of the given ball pairs. If the shards differ, right rows are numbered after left.

    The core of a dense ball is the set of vectors within half the threshold angle of its centroid. Any two core vectors
    are linked by the triangle inequality, so only pairs with an endpoint outside the core need to be compared.
    """
    right_offset = 0 if left is right else len(left.ids)
    accumulator = _LinkAccumulator(right_offset + len(right.ids))
    core_threshold = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def compare_pairwise(members: np.ndarray, candidates: np.ndarray) -> None:
        candidate_matrix = right.exact[candidates].T
        block_size = _BLOCK_CELLS // max(len(candidates), 1) + 1
        for start in range(0, len(members), block_size):
            block = members[start : start + block_size]
            similarities = (
                left.exact[block]
                @ candidate_matrix
                / (left.lengths[block, None] * right.lengths[candidates])
            )
            accumulator.add(block, right_offset + candidates, similarities >= threshold)

    for members, candidates in _iter_candidate_blocks(left, right, ball_pairs):
        if len(members) >= _DENSE_BALL_SIZE:
            centroid = left.graph.vectors[members].sum(axis=0, dtype=np.float64)
            left_core_mask, right_core_mask = (
                shard.exact[rows] @ centroid
                >= core_threshold * np.linalg.norm(centroid) * shard.lengths[rows]
                for shard, rows in ((left, members), (right, candidates))
            )
            accumulator.add_all(
                members[left_core_mask], right_offset + candidates[right_core_mask]
            )
            compare_pairwise(members[left_core_mask], candidates[~right_core_mask])
            members = members[~left_core_mask]
        compare_pairwise(members, candidates)
    return accumulator


def _link_shards(
    left: _Shard, right: _Shard, threshold: float, min_recall: float
) -> pa.Table:
    """Return the link count and component `root` of each vector that has links between the two shards."""
    matches, audit_results = [], []
    for query_shard, index_shard in (
        [(left, right)] if left is right else [(left, right), (right, left)]
    ):
        audit_results.append(
            _tune_beam_width(
                index_shard.graph, query_shard.graph.vectors, threshold, min_recall
            )
        )
        query_rows, balls = index_shard.graph.search(
            query_shard.graph.vectors, threshold, audit_results[-1][0]
        )
        matches.append(np.column_stack([query_shard.graph.balls[query_rows], balls]))
    ball_pairs = np.concatenate([matches[0], matches[-1][:, ::-1]])
    if left is right:
        multi_member_balls = np.flatnonzero(np.bincount(left.graph.balls) > 1)
        ball_pairs = np.concatenate(
            [
                ball_pairs[ball_pairs[:, 0] != ball_pairs[:, 1]],
                np.column_stack([multi_member_balls, multi_member_balls]),
            ]
        )

    accumulator = _verify_links(left, right, np.unique(ball_pairs, axis=0), threshold)
    ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
    beam_widths, recalls = zip(*audit_results)
    audit_columns = {
        "beam": np.full(len(ids), max(beam_widths)),
        "recall": np.full(len(ids), min(recalls)),
    }
    result = pa.table(
        {
            "vec_id": ids,
            "n_links": accumulator.counts,
            "root": ids[accumulator.contract()],
        }
        | audit_columns
    )
    return result.filter(accumulator.counts > 0)


def _group_shard_pairs(
    indexed_df: DataFrame, shard_col: str, partner_col: str, partner_range_sql: str
) -> GroupedData:
    replicated_df = indexed_df.selectExpr(
        "*", f"explode(sequence({partner_range_sql})) AS partner"
    )
    keyed_df = replicated_df.selectExpr(
        "dimensions AS width",
        f"shard AS {shard_col}",
        f"partner AS {partner_col}",
        "struct(vec_id, embedding, node, ball, links) AS row",
    )
    return repartition_and_group(keyed_df, "width", "left_shard", "right_shard")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.98,
    shard_values: int = 1 << 22,
    min_shards: int = 3,
) -> DataFrame:
    """Group vectors into connected components, linking pairs with a cosine similarity of at least `threshold`.

    Every link is verified in double precision. Each search is audited against brute force, and its beam width is
    doubled until it reaches `min_recall`; a link is missed only if the searches from both endpoints miss it. A shard
    holds at most about `shard_values` values, which bounds task memory.

    Returns one row per vector with `vec_id`, `n_links`, `component_id` (the smallest id in its component) and `kept`
    (whether that id is its own). An `embedding` that is null, empty, all zeros, or has a null or non-finite element has
    no links, and vectors of different dimensions are never linked. Rows with a null `vec_id` are dropped, and rows that
    share a `vec_id` are deduplicated to the greatest vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    deduplicated_df = deduplicate_by_id(
        vectors.selectExpr("BIGINT(vec_id) AS vec_id", "embedding")
    )
    is_valid_expr = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_df = deduplicated_df.where(is_valid_expr).selectExpr(
        "*", "size(embedding) AS dimensions", "xxhash64(vec_id, 1) AS draw"
    )
    # A node's links take as much memory as MAX_DEGREE values, however few dimensions the vectors have.
    shard_count_expr = f"greatest(ceil(count(*) * greatest(dimensions, {MAX_DEGREE}) / {shard_values}), {min_shards})"
    # Safe to collect: the number of rows is bounded by the largest vector dimension.
    shard_counts = dict(
        valid_df.groupBy("dimensions").agg(*to_columns(shard_count_expr)).collect()
    ) or {0: 1}
    map_entries = ", ".join(
        f"{dimensions}, {count}L" for dimensions, count in shard_counts.items()
    )
    sharded_df = valid_df.selectExpr("*", f"map({map_entries})[dimensions] AS shards")
    sharded_df = sharded_df.selectExpr("*", "pmod(xxhash64(vec_id), shards) AS shard")
    schema = f"{sharded_df.schema.toNullable().toDDL()}, node INT, ball INT, links ARRAY<INT>"
    shard_groups = repartition_and_group(sharded_df, "dimensions", "shard")
    indexed_df = materialize(
        shard_groups.applyInArrow(lambda shard: _build_shard(shard, threshold), schema)
    )
    empty_result = to_arrow_schema(
        StructType.fromDDL(_LINK_RESULT_SCHEMA)
    ).empty_table()

    def link_shard_pair(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return empty_result
        left_shard = _Shard.read(pa.Table.from_struct_array(left["row"]))
        right_shard = (
            left_shard
            if key[1] == key[2]
            else _Shard.read(pa.Table.from_struct_array(right["row"]))
        )
        return _link_shards(left_shard, right_shard, threshold, min_recall)

    left_groups = _group_shard_pairs(
        indexed_df, "left_shard", "right_shard", "shard, shards - 1"
    )
    links_df = materialize(
        left_groups.cogroup(
            _group_shard_pairs(indexed_df, "right_shard", "left_shard", "0L, shard")
        ).applyInArrow(link_shard_pair, _LINK_RESULT_SCHEMA)
    )
    log.info(
        "Widest beam %s, lowest audited recall %s",
        *links_df.agg(*to_columns("max(beam)", "min(recall)")).first(),
    )
    counts_df = links_df.groupBy("vec_id").agg(*to_columns("sum(n_links) AS n_links"))
    components_df = assign_component_ids(
        links_df.selectExpr("vec_id AS source", "root AS target"), "vec_id"
    )
    joined_df = join_without_broadcast(
        deduplicated_df.select("vec_id"),
        join_without_broadcast(counts_df, components_df, ["vec_id"]),
        ["vec_id"],
        "left",
    )
    labeled_df = joined_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return labeled_df.selectExpr("*", "vec_id = component_id AS kept")
