"""Tests that tasks receive every text intact, regardless of chunking and batching."""

from hazeline.llm.corpus import _TEXT_CHUNK_BYTES, map_texts

SCHEMA = "doc_id BIGINT, text STRING"


def test_map_texts_preserves_content_and_order_across_chunks_and_batches(spark):
    sizes = (
        10_000 * _TEXT_CHUNK_BYTES,
        0,
        1,
        _TEXT_CHUNK_BYTES - 1,
        _TEXT_CHUNK_BYTES,
        _TEXT_CHUNK_BYTES + 1,
        0,
    )
    texts = [
        *("x" * size for size in sizes),
        "é語" * 1_100_000,
        "語" * _TEXT_CHUNK_BYTES,
        "",
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (7, 7, None)]
    input_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert list(map(tuple, map_texts(input_df, iter, SCHEMA).collect())) == rows


def test_map_texts_handles_empty_texts_and_empty_partitions(spark):
    input_df = spark.range(2, numPartitions=4).selectExpr("id AS doc_id", "'' AS text")
    assert list(map(tuple, map_texts(input_df, iter, SCHEMA).collect())) == [
        (0, ""),
        (1, ""),
    ]
