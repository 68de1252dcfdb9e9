"""Filter documents by perplexity under a model trained on trusted text, using per-language cutoffs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import SLICE_BYTES
from hazeline.llm.corpus import IdSet, deduplicate_by_id, select_texts
from hazeline.llm.kneser_ney import fit_kneser_ney, perplexities
from hazeline.session import setting

_BATCH_BYTES = 4 * SLICE_BYTES

# Quantiles use a log-perplexity histogram of all documents. At this resolution they overestimate by at most 1%.
_BINS_PER_NAT = 100

# Minimum number of held-out trusted documents needed to reliably estimate a language's upper quantile.
_MIN_DOCUMENTS = 50


def _compute_perplexity_quantiles(
    scored_df: DataFrame, quantile: float, output_col: str
) -> DataFrame:
    """Return each language's perplexity quantile as `output_col` and its document count as `<output_col>_count`."""
    histogram_df = scored_df.groupBy(
        "language", *to_columns(f"ceil(ln(perplexity) * {_BINS_PER_NAT}) AS bin")
    ).count()
    cumulative_df = histogram_df.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY language ORDER BY bin) AS up_to",
        "sum(count) OVER (PARTITION BY language) AS total",
    )
    upper_bins = cumulative_df.filter(f"up_to >= {quantile} * total").groupBy(
        "language"
    )
    return upper_bins.agg(
        *to_columns(
            f"exp(min(bin) / {_BINS_PER_NAT}) AS {output_col}",
            f"max(total) AS {output_col}_count",
        )
    )


def _compute_cutoffs(
    non_empty_df: DataFrame,
    held_out_df: DataFrame,
    score_col: str,
    quantile: float,
    margin: float,
) -> DataFrame:
    """Return the `cutoff` per `language` for the perplexity column `score_col`."""
    non_empty_df, held_out_df = (
        df.selectExpr("language", f"{score_col} AS perplexity")
        for df in (non_empty_df, held_out_df)
    )
    pooled_row = _compute_perplexity_quantiles(
        held_out_df.withColumn("language", lit("")), quantile, "upper"
    ).first()
    per_language_df = _compute_perplexity_quantiles(held_out_df, quantile, "upper")
    fallback_expr = f"IF(upper_count >= {_MIN_DOCUMENTS}, NULL, {pooled_row['upper'] if pooled_row else 0}D)"
    return (
        _compute_perplexity_quantiles(non_empty_df, 0.5, "median")
        .join(per_language_df, "language", "left")
        .selectExpr(
            "language",
            f"{margin}D * greatest(coalesce(upper, median), {fallback_expr}) AS cutoff",
        )
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_docs: int = 10_000,
    quantile: float = 0.99,
    margin: float = 1.5,
) -> DataFrame:
    """Score each document by Kneser-Ney perplexity and mark those within their language's cutoffs as kept.

    The model is trained on a hash-based sample of about half the documents in `trusted_ids`, capped at
    `max_training_docs`. The remaining trusted documents are held out, and a language's `cutoff` is `margin` times the
    given `quantile` of their perplexities. The rejection rate therefore tracks the amount of low-quality text, and a
    clean corpus is kept in full. For a language with few trusted documents, the cutoff is at least the pooled cutoff
    across all languages. For one with no held-out documents, it is also at least `margin` times its own median.

    A document must pass two checks. `perplexity` scores its word sequence, with words that don't recur in the training
    text replaced by their word shapes. `byte_perplexity` also scores the spelling of those words, which detects
    gibberish with common word shapes. `byte_cutoff` is computed in the same way as `cutoff`.

    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `cutoff`, `byte_perplexity`, `byte_cutoff` and `kept`. Null or
    blank text has null perplexities and is not kept. A null `lang` is treated as a separate language. If there is no
    trusted text, all non-blank documents are kept. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the maximum text value.
    """
    texts_df = deduplicate_by_id(select_texts(docs, "CAST(lang AS STRING) AS lang"))
    trusted_df = join_without_broadcast(
        texts_df.select("doc_id"),
        trusted_ids.selectExpr("BIGINT(doc_id) AS doc_id"),
        ["doc_id"],
        "left_semi",
    )
    sample_df = (
        trusted_df.filter("pmod(xxhash64(doc_id), 2) = 0")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_docs)
    )
    training_ids = IdSet(sample_df)
    languages_df = texts_df.selectExpr(
        "doc_id", "lang", "to_json(array(lang)) AS language"
    )
    # Tasks process one slice at a time, so larger Arrow batches only add Python worker and executor off-heap memory.
    with setting(
        docs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    ):
        model = fit_kneser_ney(
            materialize(training_ids.keep(texts_df).select("text").distinct())
        )
        scored_df = materialize(
            join_without_broadcast(
                perplexities(texts_df, model), languages_df, ["doc_id"]
            )
        )

    non_empty_df = scored_df.filter("n_tokens > 0")
    held_out_df = join_without_broadcast(
        training_ids.drop(non_empty_df), trusted_df, ["doc_id"], "left_semi"
    )
    byte_cutoffs_df = _compute_cutoffs(
        non_empty_df, held_out_df, "byte_perplexity", quantile, margin
    ).toDF("language", "byte_cutoff")
    if not model.spelling.weights.any():
        # Disable the byte cutoff: with no training words, byte perplexity would only reflect word length.
        byte_cutoffs_df = byte_cutoffs_df.withColumn("byte_cutoff", lit(math.inf))
    cutoffs_df = _compute_cutoffs(
        non_empty_df, held_out_df, "perplexity", quantile, margin
    ).join(byte_cutoffs_df, "language")
    return join_without_broadcast(
        scored_df, cutoffs_df, ["language"], "left"
    ).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "IF(n_tokens > 0, perplexity, NULL) AS perplexity",
        "cutoff",
        "IF(n_tokens > 0, byte_perplexity, NULL) AS byte_perplexity",
        "byte_cutoff",
        "n_tokens > 0 AND perplexity <= cutoff AND byte_perplexity <= byte_cutoff AS kept",
    )
