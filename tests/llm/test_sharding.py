"""Tests for shard balance, completeness and ordering."""

from collections import Counter

import pytest

from hazeline.llm.queries import balanced_shards
from hazeline.llm.sharding import assign_shards, build_keyed_records, write_shards
from tests.compare import assert_frames_equal, to_pandas, values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


def assert_contiguous_slots(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    text_expr = "IF(id % 3 = 0, repeat('same', 50), repeat(string(id DIV 4), 1 + id DIV 4 % 60))"
    return build_keyed_records(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def test_shard_sizes_are_balanced_despite_duplicate_skew(lopsided):
    assignments = to_pandas(assign_shards(lopsided, shards=12, ranges_per_shard=50))
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == 30_000 and list(sizes.index) == list(range(12))
    assert (sizes / sizes.mean() - 1).abs().max() <= 2 / 50
    assert assignments.sort_values(["shard", "slot"]).shard_key.is_monotonic_increasing
    assert (assignments.groupby("text").shard.nunique() > 1).sum() <= 3
    assert_contiguous_slots(assignments)


def test_shard_assignment_is_independent_of_input_partitioning(lopsided):
    assert_frames_equal(
        *(
            assign_shards(lopsided.repartition(n), 5).select("doc_id", "shard", "slot")
            for n in (1, 7)
        )
    )


def test_each_edge_case_row_is_assigned_a_slot(spark):
    assignments_df = assign_shards(
        build_keyed_records(make_documents_df(spark, EDGE_CASE_ROWS)).selectExpr(
            "*", "'old' AS shard"
        ),
        24,
    )
    expected = [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(values(assignments_df, "doc_id", "size")) == Counter(expected)
    assert_contiguous_slots(to_pandas(assignments_df))


def test_empty_input_returns_no_records(spark):
    assert assign_shards(
        build_keyed_records(make_documents_df(spark, [])), 24
    ).isEmpty()


def test_written_shards_contain_all_documents(spark, output_dir):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(60)]
    write_shards(make_documents_df(spark, rows), output_dir, 3)
    written_df = spark.read.parquet(output_dir)
    assert values(written_df, "doc_id", "text") == rows and set(
        values(written_df, "shard")
    ) == {0, 1, 2}


def test_sample_corpus_is_balanced_across_all_shards(spark, sample_dir):
    assignments = to_pandas(balanced_shards(spark, sample_dir))
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24
        and (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    )
    assert_contiguous_slots(assignments)
