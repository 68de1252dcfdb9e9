"""Tests for Kneser-Ney perplexity against a reference implementation and the quality filter on held-out labels."""

import math
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.corpus import read_corpus, read_trusted_ids, select_texts
from hazeline.llm.kneser_ney import (
    _route_ngrams_to_shards,
    _decompress_ints,
    estimate_discounts,
    fit_kneser_ney,
    perplexities,
)
from hazeline.llm.quality import classify_quality
from hazeline.llm.spelling import SpellingModel
from hazeline.llm.vocabulary import BEGIN, END, Vocabulary
from tests.compare import to_pandas, values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, gibberish, prose


def build_reference_scorer(training_texts: list[str], vocabulary, order: int):
    def extract_ngrams(text: str) -> list[tuple]:
        tokens = [
            BEGIN,
            *vocabulary.encode(pa.array([text]), mark_runs=True)[0].tolist(),
            END,
        ]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(ngram for text in training_texts for ngram in extract_ngrams(text))
    counts_by_context = defaultdict(list)
    for size in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == size])
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / vocabulary.size
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        discounts = (
            0,
            *estimate_discounts(
                [counts_of_counts[len(ngram), count] for count in (1, 2, 3, 4)]
            ),
        )
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    assert sum(
        probability((BEGIN, token)) for token in range(vocabulary.size)
    ) == pytest.approx(1)
    return lambda text: sum(
        math.log(probability(ngram)) for ngram in extract_ngrams(text)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([1, 1, 9, 1])
        == (0.5, 1, 1.5)
    )


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_joins_match_reference_probabilities(spark, order, monkeypatch):
    monkeypatch.setattr("hazeline.llm.kneser_ney._LANE_DOCUMENTS", 10)
    training_texts = [prose(seed, seed) for seed in range(150)]
    test_texts = [
        *training_texts[:20],
        *(prose(seed) for seed in range(200, 215)),
        "UNSEEN!! 123 a a a a a",
    ]
    model = fit_kneser_ney(
        select_texts(make_documents_df(spark, enumerate(training_texts))),
        order,
        vocabulary_size=400,
    )
    actual = values(
        perplexities(
            select_texts(make_documents_df(spark, enumerate(test_texts))), model
        ),
        "doc_id",
        "log_probability",
    )
    reference_scorer = build_reference_scorer(training_texts, model.vocabulary, order)
    np.testing.assert_allclose(
        [value for _, value in actual],
        [reference_scorer(text) for text in test_texts],
        atol=1e-4,
    )


def test_routing_filters_out_bigrams_absent_from_model(spark, monkeypatch):
    model = fit_kneser_ney(select_texts(make_documents_df(spark, [(1, "a b c a b c")])))
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=int)
    )
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["c b a " * 500, "a b c"]})
    (routed_batch,) = _route_ngrams_to_shards(
        [batch],
        model.vocabulary,
        model.spelling,
        model.unigrams,
        model.marks,
        model.order,
        13,
        1,
    )
    assert (
        sum(
            len(_decompress_ints(pairs))
            for pairs in routed_batch["pairs"].drop_null().to_pylist()
        )
        == 4
    )


def test_each_repeated_word_gets_a_unique_token_id(spark):
    words = [f"w{i}" for i in range(70_000)]
    model = fit_kneser_ney(
        select_texts(make_documents_df(spark, [(1, " ".join(words * 2))]))
    )
    assert len(set(model.vocabulary.encode(pa.array(words))[0])) == len(words)
    test_df = select_texts(
        make_documents_df(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    )
    (_, forward_perplexity), (_, reversed_perplexity) = values(
        perplexities(test_df, model), "doc_id", "perplexity"
    )
    assert forward_perplexity < 2 and reversed_perplexity > len(words)


def test_spelling_model_matches_reference_probabilities(spark):
    def extract_trigrams(text: str) -> list[bytes]:
        return [
            (b"  " + word + b" ")[offset : offset + 3]
            for word in text.encode().split()
            for offset in range(len(word) + 1)
        ]

    def probability(ngram: bytes) -> float:
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    training_texts = [prose(seed) for seed in range(20)]
    counts_by_context = defaultdict(Counter)
    for ngram in extract_trigrams(" ".join(training_texts)):
        for start in range(3):
            counts_by_context[ngram[start:2]][ngram[2]] += 1
    # The gibberish is synthetic test data.
    test_texts = ["", prose(30), gibberish(30), " ", "ünï\t語\n", "a"]
    words = Vocabulary(np.array([], np.int64), 400).read(pa.array(test_texts))
    actual = SpellingModel.count(
        make_documents_df(spark, enumerate(training_texts))
    ).log_probabilities(words)
    expected = [
        sum(math.log(probability(ngram)) for ngram in extract_trigrams(text))
        for text in test_texts
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_rejects_lowercase_gibberish(spark):
    trusted_rows = [(100 + seed, prose(seed), "en") for seed in range(200)]
    # The gibberish is synthetic test data.
    held_out_rows = [
        (seed, (gibberish if seed < 5 else prose)(500 + seed), "en")
        for seed in range(10)
    ]
    classified_df = classify_quality(
        make_documents_df(spark, [*trusted_rows, *held_out_rows]),
        make_documents_df(spark, trusted_rows),
    )
    assert values(classified_df.where("NOT kept"), "doc_id") == [0, 1, 2, 3, 4]


def test_classification_agrees_with_held_out_labels(spark, sample_dir):
    classified_df = classify_quality(
        read_corpus(spark, sample_dir),
        read_trusted_ids(spark, sample_dir).where("doc_id < 500"),
    )
    held_out = to_pandas(
        classified_df.where("doc_id >= 500").join(
            read_corpus(spark, sample_dir, "labels"), "doc_id"
        )
    )
    keep_rates = held_out.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_cutoffs_are_per_language_and_edge_case_rows_are_classified(spark):
    trusted_rows = [(100 + seed, prose(seed), "en") for seed in range(200)]
    greek_rows = [
        (400 + seed, prose(seed, letters="αβγδεζ"), "el") for seed in range(20)
    ]
    # The spam is synthetic test data.
    spam_rows = [
        (10, "buy " * 80, "en"),
        (11, prose(1).upper().replace(" ", "!! "), "en"),
    ]
    classified_df = classify_quality(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *spam_rows, *trusted_rows, *greek_rows]
        ),
        make_documents_df(spark, trusted_rows),
    )
    actual = to_pandas(classified_df).set_index("doc_id")
    assert len(actual) == 229 and actual.index.is_unique
    assert set(actual.index[~actual.kept]) - {4, -(2**63)} == {1, 2, 3, 10, 11}
    assert (
        actual.cutoff[400] > actual.cutoff[100]
        and actual.perplexity[[1, 2, 3]].isna().all()
    )


def test_keeps_all_non_empty_documents_without_trusted_text(spark):
    empty_df = make_documents_df(spark, [])
    assert values(
        classify_quality(make_documents_df(spark, [(1, "a b"), (2, "!!!")]), empty_df),
        "kept",
    ) == [True, True]
    assert classify_quality(empty_df, empty_df).isEmpty()
