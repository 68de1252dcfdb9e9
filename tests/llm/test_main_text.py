"""Tests for exact marginals and main-text extraction on layouts unseen in training. The pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from hazeline.llm.corpus import read_corpus
from hazeline.llm.main_text import Forest, Potentials, extract_main_text, fit_potentials
from hazeline.llm.queries import page_main_texts
from tests.compare import values
from tests.llm.samples import LONG_TEXT, prose, with_conflicting_columns

ONE, TWO, OTHER = (
    prose(seed, words) + "." for seed, words in ((1, 40), (2, 30), (3, 90))
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section><h2>Replies</h2><p>{OTHER}</p></section></main><aside><p>{OTHER}</p></aside><footer>Legal.</footer>",
    "named": f"<div id='topbar'>{MENU}</div><div class='cookie-notice'><p>{OTHER}</p></div>"
    f"<div class='page has-sidebar'><div class='post'>{BODY}<div class='ad'>Buy now.</div></div>"
    f"<div id='comments'><div class='comment'><p>{OTHER}</p></div></div></div>",
    "bare": f"<div>{MENU}</div><div><div>{BODY}</div><div><div><p>{OTHER}</p></div><div><p>Nice.</p></div></div></div>"
    "<div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Buy now.<tr><td>All rights reserved.</table>",
    "form": f"<form><div>{MENU}</div><div>{BODY}</div><input><button>Send</button></form>",
    "split": f"<h1>Title</h1><div class='k'><p>{ONE}<p>Short.</div><div class='z'>Buy now.</div>"
    f"<div class='k'>{TWO}</div>",
    "nested": f"<article><header><h1>Title</h1></header><div><p>{ONE}</p><aside>Buy now.</aside><p>Short.</p></div>"
    f"<p hidden>No.</p><p>{TWO}<script>'</p>'</script></p><form><label>Mail</label></form><footer>Tags</footer>"
    f"<article><p>{OTHER}</p></article></article>",
    "siblings": f"<article>{BODY}</article><section><article><p>{OTHER}</p></article></section>",
    "teasers": f"<div>{BODY}</div><div><article><p>{OTHER}</p></article></div>",
    "classes": f"<h1><a href='/'>Site</a></h1><main><article class='post tag-legal'>{BODY}<span class='ad'>Buy</span>",
    "divisions": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div><div>{OTHER}</div><div>Legal.</div>",
    "plain": f"<body>{MENU}{BODY}",
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id BIGINT, url STRING, html STRING, text STRING"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_potentials(read_corpus(spark, sample_dir, "pages"))


def test_belief_propagation_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    tree = np.array(
        [[-1, 0, 2], [0, 1, 2], [1, 2, 1], [2, 3, 0], [1, 2, 0], [0, 1, 1], [5, 2, 0]]
    )
    log_odds = rng.normal(size=7)
    edge_scores = rng.normal(size=(3, 2, 2))
    states = np.array(list(product((0, 1), repeat=7)))
    weights = np.exp(
        states @ log_odds
        + edge_scores[tree[1:, 2], states[:, tree[1:, 0]], states[:, 1:]].sum(axis=1)
    )
    node_probs, edge_probs = Forest([tree, tree]).marginals(
        np.tile(log_odds, 2), edge_scores
    )
    np.testing.assert_allclose(node_probs[7:], weights @ states / weights.sum())
    np.testing.assert_allclose(
        edge_probs[8:, 1, 0],
        weights @ (states[:, tree[1:, 0]] > states[:, 1:]) / weights.sum(),
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(page))
        for page_id, page in values(
            read_corpus(spark, sample_dir, "pages"), "page_id", "html"
        )
    ]
    assert values(page_main_texts(spark, sample_dir), "page_id", "text") == expected


def test_extracts_same_article_from_unseen_layouts(spark, model):
    result_df = extract_main_text(
        make_pages_df(spark, [(1, name, page, None) for name, page in LAYOUTS.items()]),
        model,
    )
    assert dict(values(result_df, "url", "text")) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_supervised_training_corrects_prior_errors(spark):
    def make_page_row(seed: int) -> tuple:
        return (
            seed,
            None,
            f"<article><p>{prose(seed)}</p><p><a href='/'>More {seed}</a></p></article>",
            prose(seed),
        )

    holdout_df = make_pages_df(spark, [make_page_row(99)])
    trained_model = fit_potentials(
        make_pages_df(spark, [make_page_row(seed) for seed in range(30)]),
        "text",
        prior_strength=0.01,
    )
    assert values(extract_main_text(holdout_df, Potentials.prior()), "text") == [
        f"{prose(99)}\nMore 99"
    ]
    assert values(extract_main_text(holdout_df, trained_model), "text") == [prose(99)]


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{ONE}</footer>": "",
        "<article><p>a&amp;b &#x1F600;&nbsp;\n c<b>d</b><br>e &lt;p&gt;<!-- no --></i></div><![x]>": "a&b 😀 cd e <p>",
        "<div>" * 5000 + ONE + "<script>never closed": ONE,
        f"<article><p>{LONG_TEXT}": LONG_TEXT,
        ONE: ONE,
    }
    pages_df = make_pages_df(
        spark,
        [(page_id, None, page, None) for page in cases for page_id in (1, 1, None)],
    )
    actual = values(extract_main_text(pages_df, model), "text", "n_chars")
    assert Counter(actual) == Counter(
        [(text, len(text)) for text in cases.values()] * 3
    )
    assert np.isfinite(fit_potentials(pages_df).weights).all()


def test_fitting_on_empty_input_returns_prior(spark):
    model = fit_potentials(make_pages_df(spark, []))
    assert np.array_equal(model.weights, Potentials.prior().weights)
    assert extract_main_text(make_pages_df(spark, []), model).isEmpty()
