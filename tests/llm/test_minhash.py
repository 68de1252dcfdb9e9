"""Tests for MinHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from hazeline.llm.corpus import read_corpus
from hazeline.llm.minhash import SimilarityConfig, find_near_duplicates
from hazeline.llm.queries import near_duplicate_groups
from tests.compare import values
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    reference_connected_components,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    shingles.pop(None, None)
    edges = (
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a
        and 9 * min(len(a), len(b)) >= (threshold := 4 * (len(a) + len(b)))
        and 9 * len(a & b) >= threshold
    )
    return sorted(
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = values(read_corpus(spark, sample_dir), "doc_id", "text")
    assert values(
        near_duplicate_groups(spark, sample_dir), *COLUMNS
    ) == brute_force_dedup(rows, 4)


@pytest.mark.parametrize("block_members", [1024, 8])
def test_near_threshold_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, block_members
):
    monkeypatch.setattr("hazeline.llm.minhash._BLOCK_MEMBERS", block_members)
    chain_words = prose(1, 400).split()
    tokens = [f"w{i}" for i in range(104)]
    texts = [
        apply_random_edits(prose(2, 200), 5 - seed // 30, seed) for seed in range(150)
    ]
    texts += [apply_random_edits(prose(seed % 5 + 10), 2, seed) for seed in range(100)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(3, 60)} {prose(seed, 25)}" for seed in range(20, 60)]
    texts += [
        " ".join(tokens),
        " ".join(tokens[:84]),
        " ".join(tokens[21:]),
        "ONE",
        "É",
        "é",
        LONG_TEXT + " more",
    ]
    # These variants match only their original, which has the highest ID and so is never first in a candidate list.
    texts += [
        *(apply_random_edits(prose(4, 200), 4, seed) for seed in range(200, 240)),
        prose(4, 200),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert values(
        find_near_duplicates(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 5)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_match_threshold_increases_with_miss_rate():
    assert (
        SimilarityConfig(miss_rate=1e-9).matches
        < SimilarityConfig().matches
        < SimilarityConfig(miss_rate=0.5).matches
        == 77
    )
    assert SimilarityConfig(percent=100).matches == 96
