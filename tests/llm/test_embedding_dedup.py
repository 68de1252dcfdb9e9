"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from hazeline.folders import materialize
from hazeline.llm.embedding_dedup import (
    _tune_beam_width,
    _build_shard,
    _link_shards,
    _Shard,
    _LinkAccumulator,
    find_near_duplicate_vectors,
)
from hazeline.llm.small_world import HnswIndex
from tests.compare import values
from tests.llm.samples import reference_connected_components, with_conflicting_columns


def table(spark, rows):
    return materialize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
        )
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shard(vectors: np.ndarray, first_id: int = 0) -> _Shard:
    ids = first_id + np.arange(len(vectors))
    return _Shard.read(
        _build_shard(
            pa.table({"vec_id": ids, "embedding": list(vectors), "draw": ids}), 0.9
        )
    )


@pytest.mark.parametrize("shard_values", [1 << 22, 20_000])
def test_finds_near_duplicate_pairs_clusters_and_chains(spark, shard_values):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(2500, 32))
    angles = np.linspace(0, 3, 12)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:500] + rng.normal(size=(500, 32)) * 0.47,
            base_vectors[500] + rng.normal(size=(400, 32)) * 0.33,
            base_vectors[501] + rng.normal(size=(600, 32)) * 0.02,
            np.tile(base_vectors[502], (300, 1)),
            np.cos(angles) * base_vectors[503] + np.sin(angles) * base_vectors[504],
        ]
    )
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
            ).values()
        )
    )
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))), shard_values=shard_values
    )
    _, link_counts, components = np.array(
        values(result_df, "vec_id", "n_links", "component_id")
    ).T
    assert (link_counts <= adjacency.sum(axis=1)).all() and (
        roots[components] == roots
    ).all()
    assert (
        link_counts[adjacency.any(axis=1)]
        / adjacency.sum(axis=1)[adjacency.any(axis=1)]
    ).mean() >= 0.99
    assert (
        link_counts.sum() >= 0.999 * adjacency.sum()
        and (components == roots).mean() >= 0.995
    )


@pytest.mark.parametrize("dimensions", [2, 3, 32])
def test_link_counts_match_brute_force_for_cluster_with_outliers(dimensions):
    rng = np.random.default_rng(2)
    vectors = 1 + rng.normal(size=(1200, dimensions)) * rng.uniform(0, 0.45, (1200, 1))
    left = shard(vectors[:700])
    right = shard(vectors[700:], 700)
    link_counts = np.zeros(len(vectors), np.int64)
    for shard_a, shard_b in ((left, left), (left, right), (right, right)):
        result = _link_shards(shard_a, shard_b, 0.9, 1)
        link_counts[result["vec_id"].to_numpy()] += result["n_links"].to_numpy()
    assert (
        link_counts.tolist()
        == (
            (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9).sum(axis=1) - 1
        ).tolist()
    )


def test_dense_cluster_is_linked_without_materializing_pairs(monkeypatch):
    pair_counts = []
    monkeypatch.setattr(
        _LinkAccumulator,
        "add",
        lambda self, src, dst, is_similar: pair_counts.append(is_similar.size),
    )
    vectors = 1 + np.random.default_rng(3).normal(size=(4000, 32)) * 0.05
    result = _link_shards(shard(vectors[:2000]), shard(vectors[2000:], 2000), 0.9, 0.98)
    assert result["n_links"].to_pylist() == [2000] * 4000 and set(
        result["root"].to_pylist()
    ) == {0}
    assert sum(pair_counts) == 0


def test_beam_width_increases_until_target_recall_is_met():
    vectors = l2_normalise(np.random.default_rng(1).normal(size=(4000, 96))).astype(
        np.float32
    )
    index = HnswIndex.build(vectors, 0.6)
    (min_width, _), (tuned_width, recall) = (
        _tune_beam_width(index, vectors[:1], 0.6, target) for target in (0, 0.99)
    )
    assert min_width < tuned_width < len(vectors) and recall >= 0.99


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
    ]
    rows += [
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
        (6, [1e-300]),
        (7, [1.0] * 5000),
        (8, [2.0] * 5000),
    ]
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 7),
    ]
    actual = values(
        find_near_duplicate_vectors(table(spark, rows)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == expected + [(vec_id, 0, vec_id) for vec_id in range(10, 22)]


def test_threshold_is_applied_in_double_precision(spark):
    above, below = 0.9 + 1e-12, 0.9 - 1e-12
    rows = [
        (1, [1.0, 0.0]),
        (2, [above, (1 - above**2) ** 0.5]),
        (3, [below, -((1 - below**2) ** 0.5)]),
    ]
    result_df = find_near_duplicate_vectors(table(spark, rows), min_shards=1)
    assert values(result_df, "vec_id", "n_links", "kept") == [
        (1, 1, True),
        (2, 1, False),
        (3, 0, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
