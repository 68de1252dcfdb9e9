"""Tests for the effect of each corpus pipeline stage. The spam text and the credential are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from hazeline.folders import materialize
from hazeline.llm.arrays import slices
from hazeline.llm.kneser_ney import perplexities
from tests.compare import values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose


def test_each_stage_removes_its_target_content(spark, tmp_path):
    clean_rows = [(100 + seed, prose(100 + seed, 200), "en") for seed in range(150)]
    dirty_texts = {
        301: "buy " * 200,
        302: prose(100, 200),
        303: prose(101, 200) + " more",
        304: prose(7, 200) + " token=abc123xyz",
    }
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *clean_rows,
            *((doc_id, text, "en") for doc_id, text in dirty_texts.items()),
        ],
    )
    spark.range(100, 250).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    remaining_ids = [
        values(
            df.filter("doc_id IN (1, 2, 3, 5) OR doc_id BETWEEN 300 AND 400"), "doc_id"
        )
        for df in stage_dfs[1:5]
    ]
    assert remaining_ids == [[5, 5, 302, 303, 304], [5, 303, 304], [5, 304], [5, 304]]
    assert (
        stage_dfs[4].filter("doc_id BETWEEN 100 AND 249 OR doc_id IS NULL").count()
        == 152
    )
    assert values(stage_dfs[4].filter("doc_id = 304"), "text") == [
        prose(7, 200) + " token=<SECRET>"
    ]
    assert values(stage_dfs[5].filter("start = 0"), "doc_id") == values(
        stage_dfs[4], "doc_id"
    )


def test_quality_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def spy_perplexities(texts_df, model):
        batch_sizes.extend(
            values(texts_df.mapInArrow(measure_batches, "size BIGINT"), "size")
        )
        return perplexities(texts_df, model)

    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "rpad(id, 80000) AS text", "'en' AS lang"
    )
    spark.range(4).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    batch_sizes, original_conf = [], spark.conf.getAll
    monkeypatch.setattr("hazeline.llm.quality.perplexities", spy_perplexities)
    corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path))
    assert sum(batch_sizes) > 16_000_000 and max(batch_sizes) < 5_000_000
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("stage", "module"), [("minhash_near_dedup", "minhash"), ("packing", "packing")]
)
def test_minhash_and_packing_stages_limit_arrow_batch_size(
    spark, tmp_path, monkeypatch, stage, module
):
    def spy_slice_batches(batches, **limits):
        for batch in batches:
            (tmp_path / str(batch.nbytes)).touch()
            yield from slices([batch], **limits)

    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "rpad(id, 80000, ' word') AS text"
    )
    original_conf = spark.conf.getAll
    monkeypatch.setattr(f"hazeline.llm.{module}.slices", spy_slice_batches)
    materialize(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path)))
    assert max(int(marker_file.name) for marker_file in tmp_path.iterdir()) < 3_000_000
    assert spark.conf.getAll == original_conf


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None)], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
