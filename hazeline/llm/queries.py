"""Corpus jobs. Each applies one operator with production settings to a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import materialize
from hazeline.llm.corpus import read_corpus, read_trusted_ids
from hazeline.llm.embedding_dedup import find_near_duplicate_vectors
from hazeline.llm.exact_dedup import find_exact_duplicates
from hazeline.llm.main_text import extract_main_text, fit_potentials
from hazeline.llm.masked_lm import fit_masked_model, compute_pseudo_likelihoods
from hazeline.llm.minhash import SimilarityConfig, find_near_duplicates
from hazeline.llm.packing import pack_sequences
from hazeline.llm.piece_sampling import PieceModel, sample_pieces
from hazeline.llm.quality import classify_quality
from hazeline.llm.secret_scan import BASE_DETECTORS, find_secrets
from hazeline.llm.sharding import assign_shards, build_keyed_records

# DuckDB reference query for `exact_duplicate_groups`. Not optimised for large inputs.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into chunks of at most 2,048 tokens. Each chunk fills its own sequence."""
    return pack_sequences(read_corpus(spark, data_dir)).selectExpr(
        "* EXCEPT (bucket, ids)", "0L AS offset", "bucket"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing total bytes across 24 shards."""
    records_df = build_keyed_records(read_corpus(spark, data_dir)).selectExpr(
        "* EXCEPT (text)", "crc32(text) AS text_crc32"
    )
    return assign_shards(materialize(records_df), shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document, including how many are classified as live or as examples.

    Spans are formatted as `kind:start:end`. For the three base detectors, a span covers the full match, so an
    assignment's span starts at the key name. `base_sha256` is the hash of these spans. For the other detectors, a span
    covers only the value.
    """
    is_base_expr = f"s.kind_no < {len(BASE_DETECTORS)}"

    def format_spans(secrets_expr: str) -> str:
        span_expr = f"struct(IF({is_base_expr}, s.match_start, s.start) AS start, s.kind_no AS no, s.kind AS kind, s.end AS end)"
        sorted_spans_expr = f"sort_array(transform({secrets_expr}, s -> {span_expr}))"
        return f"array_join(transform({sorted_spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_secrets(condition: str) -> str:
        return f"BIGINT(size(filter(secrets, s -> {condition})))"

    return find_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"{count_secrets(f's.kind_no = {idx}')} AS n_{detector.kind}"
            for idx, detector in enumerate(BASE_DETECTORS)
        ),
        f"sha2({format_spans(f'filter(secrets, s -> {is_base_expr})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        f"{count_secrets('s.live')} AS n_live",
        f"{count_secrets("s.verdict = 'example'")} AS n_examples",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and select one per group to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets are at least 80% similar, and select one per group to keep."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected at a cosine similarity threshold of 0.9, and select one per group to keep."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as a reproducible random SentencePiece segmentation, and check that it round-trips."""
    sampled_df = sample_pieces(read_corpus(spark, data_dir), PieceModel())
    return sampled_df.selectExpr(
        "doc_id", "BIGINT(size(piece_ids)) AS n_pieces", "lossless", "piece_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on trusted documents, and flag whether it is kept."""
    return classify_quality(
        read_corpus(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages whose markup identifies the article."""
    pages_df = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_potentials(pages_df))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a window-based masked language model on all documents, and score each by pseudo-likelihood."""
    docs = read_corpus(spark, data_dir)
    return compute_pseudo_likelihoods(docs, fit_masked_model(docs))
