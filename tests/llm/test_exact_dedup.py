"""Tests that quotient filters are lossless and that duplicates are confirmed by comparing bytes."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.corpus import read_corpus
from hazeline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from hazeline.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from hazeline.llm.quotient_filter import QuotientFilter
from tests.compare import assert_frames_equal, values
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df


@settings(deadline=None)
@given(
    st.sampled_from([3, 12, 60]),
    st.lists(st.lists(st.integers(0, 2**60 - 1), min_size=1), min_size=1),
)
def test_merged_filters_count_every_fingerprint(bits, partitions):
    partitions = [[value % (1 << bits) for value in part] for part in partitions]
    filters = [
        QuotientFilter.build(
            *np.unique(np.array(part, np.uint64), return_counts=True), bits
        )
        for part in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(filters, bits).contents()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


@pytest.fixture(scope="module")
def stated_groups(sample_dir):
    return (
        duckdb.read_parquet(f"{sample_dir}/documents.parquet")
        .query("documents", EXACT_DUPLICATE_GROUPS_SQL)
        .df()
    )


def test_sample_corpus_matches_reference_query(spark, sample_dir, stated_groups):
    assert_frames_equal(exact_duplicate_groups(spark, sample_dir), stated_groups)


def test_fingerprint_collisions_and_shuffle_join_do_not_change_result(
    spark, sample_dir, stated_groups, monkeypatch
):
    monkeypatch.setattr("hazeline.llm.corpus.BROADCAST_IDS", 0)
    assert_frames_equal(
        find_exact_duplicates(read_corpus(spark, sample_dir), fingerprint_bits=9),
        stated_groups,
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\x0bb"), (4, "a\xa0b"), (5, "AB")]
    actual = values(
        find_exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_groups_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (7, LONG_TEXT + "!")])
    )
    expected = [
        (1, 3, 3),
        (2, 3, 3),
        (3, 3, 3),
        (4, 4, 1),
        (5, 5, 2),
        (5, 5, 2),
        (7, 7, 1),
    ]
    assert values(result_df, "doc_id", "keep_id", "group_size")[1:-1] == expected
    assert values(result_df.filter("doc_id = 1"), "text_sha256") == [
        hashlib.sha256().hexdigest()
    ]


def test_drop_duplicates_preserves_columns_and_keeps_one_identical_row(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [None, None, -(2**63), 3, 4, 5, 2**63 - 1]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rows_sharing_an_id_are_deduplicated_by_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "only here"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (5, "cd"),
        (5, "c d"),
        (None, "a"),
    ]
    deduped_df = drop_exact_duplicates(make_documents_df(spark, rows))
    assert values(deduped_df.filter("doc_id > 0"), "doc_id", "text") == [
        (1, "a"),
        (2, "only here"),
        (3, "b"),
        (5, "c d"),
    ]
    assert values(deduped_df.filter("doc_id IS NULL"), "text") == ["a"]
