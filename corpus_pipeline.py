"""Pipeline from raw documents to training sequences: quality filter, exact and near dedup, secret redaction, packing.

Every stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, including any extra columns, and empty input produces empty output. The three filter
stages cannot evaluate rows with a null `doc_id` and pass them through.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import materialize
from hazeline.llm.corpus import IdSet, read_corpus, read_trusted_ids
from hazeline.llm.exact_dedup import drop_exact_duplicates
from hazeline.llm.minhash import find_near_duplicates
from hazeline.llm.packing import pack_sequences
from hazeline.llm.quality import classify_quality
from hazeline.llm.secret_scan import find_secrets, redact_secrets


def _apply_verdicts(verdicts_df: DataFrame, docs: DataFrame) -> DataFrame:
    return IdSet(verdicts_df.filter("NOT kept").select("doc_id")).drop(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts using a model of trusted documents. Duplicate ids share a verdict."""
    return _apply_verdicts(
        classify_quality(docs, read_trusted_ids(spark, sf_dir)), docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% 5-word shingle overlap). Null and blank texts are kept."""
    return _apply_verdicts(find_near_duplicates(docs), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace likely live credentials with a placeholder. All rows and widely copied example secrets are preserved."""
    return redact_secrets(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences with power-of-two lengths. A null text yields only its end token."""
    return pack_sequences(docs).selectExpr("*", "0L AS offset")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
