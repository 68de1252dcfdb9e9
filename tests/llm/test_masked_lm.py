"""Tests for the masked language model's probabilities, gradients and training."""

from random import Random

import numpy as np
import pytest

from hazeline.llm.masked_lm import (
    WindowNetwork,
    MaskedModelConfig,
    fit_masked_model,
    compute_pseudo_likelihoods,
)
from tests.compare import to_pandas, values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, gibberish, prose

SMALL_SETTINGS = MaskedModelConfig(
    vocabulary_size=384, mask_rate=1, worker_windows=4000, epochs=3, batch=128
)


def generate_word_pairs(seed: int) -> list[str]:
    """Generate word pairs in which the first word is predictable only from its right context."""
    return [
        f"{prefix}{number}"
        for number in Random(seed).choices(range(20), k=50)
        for prefix in "ab"
    ]


@pytest.fixture
def network() -> WindowNetwork:
    return WindowNetwork(
        SMALL_SETTINGS,
        np.random.default_rng(0).normal(
            0, 0.3, WindowNetwork(SMALL_SETTINGS).parameters.shape
        ),
    )


def test_probabilities_sum_to_one(network):
    windows = np.array(
        [[5, 300, target, 0, 77] for target in range(SMALL_SETTINGS.vocabulary_size)]
    )
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(SMALL_SETTINGS.vocabulary_size, size=(200, 5))
    for step in rng.normal(0, 1e-3, (5, len(network.parameters))):
        logp_plus, logp_minus = (
            WindowNetwork(
                SMALL_SETTINGS, network.parameters + sign * step
            ).log_probabilities(windows)
            for sign in (1, -1)
        )
        assert network.gradient(windows) @ step == pytest.approx(
            (logp_minus - logp_plus).sum() / 2, abs=2e-4
        )


def test_learns_bidirectional_context_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(seed, " ".join(generate_word_pairs(seed))) for seed in range(400)]
    )
    model, repartitioned_model = (
        fit_masked_model(docs_df.repartition(n), SMALL_SETTINGS) for n in (1, 5)
    )
    np.testing.assert_array_equal(model.parameters, repartitioned_model.parameters)
    holdout_df = make_documents_df(
        spark,
        [
            (1, " ".join(generate_word_pairs(999))),
            (2, " ".join(Random(0).sample(generate_word_pairs(999), 100))),
        ],
    )
    (_, ordered_ppl), (_, shuffled_ppl) = values(
        compute_pseudo_likelihoods(holdout_df, model), "doc_id", "pseudo_perplexity"
    )
    assert ordered_ppl < 1.5 and shuffled_ppl > 40


def test_default_config_learns_from_context(spark):
    model = fit_masked_model(
        make_documents_df(
            spark,
            [(seed, " ".join(generate_word_pairs(seed))) for seed in range(1000, 6000)],
        )
    )
    holdout_df = make_documents_df(
        spark,
        [
            (1, " ".join(generate_word_pairs(999))),
            (2, " ".join(Random(0).sample(generate_word_pairs(999), 100))),
        ],
    )
    (_, ordered_ppl), (_, shuffled_ppl) = values(
        compute_pseudo_likelihoods(holdout_df, model), "doc_id", "pseudo_perplexity"
    )
    # A uniform guess over the 40 words, ignoring context, would give a perplexity of 40 for both orderings.
    assert ordered_ppl < 4 and shuffled_ppl > 40


def test_out_of_vocabulary_words_are_scored_by_spelling(spark):
    model = fit_masked_model(
        make_documents_df(spark, [(seed, prose(seed)) for seed in range(200)]),
        SMALL_SETTINGS,
    )
    # The gibberish is synthetic. The last two words are both out of vocabulary and have the same word shape.
    holdout_df = make_documents_df(
        spark, enumerate([prose(999), gibberish(999), "salomike", "qzxwjvfq"])
    )
    scores = values(
        compute_pseudo_likelihoods(holdout_df, model), "doc_id", "pseudo_perplexity"
    )
    prose_ppl, gibberish_ppl, plausible_ppl, implausible_ppl = (
        score for _, score in scores
    )
    assert gibberish_ppl > 10 * prose_ppl and implausible_ppl > 10 * plausible_ppl


def test_scores_all_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = to_pandas(compute_pseudo_likelihoods(docs_df, fit_masked_model(docs_df)))
    assert sorted(scores.n_tokens) == sorted(
        len((text or "").split()) for _, text in EDGE_CASE_ROWS
    )
    assert ((scores.pseudo_log_likelihood < 0) == (scores.n_tokens > 0)).all()
    assert (np.isfinite(scores.pseudo_perplexity) == (scores.n_tokens > 0)).all()


def test_empty_training_data_gives_uniform_distribution(spark):
    model = fit_masked_model(make_documents_df(spark, [(1, None)]))
    assert compute_pseudo_likelihoods(
        make_documents_df(spark, []), fit_masked_model(make_documents_df(spark, []))
    ).isEmpty()
    assert values(
        compute_pseudo_likelihoods(make_documents_df(spark, [(1, "a b")]), model),
        "pseudo_perplexity",
    ) == [pytest.approx(4096)]
