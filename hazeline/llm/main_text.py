"""Main-text extraction using a conditional random field (CRF) over each page's tree.

Each node has a binary state: content or boilerplate. Its features define a unary potential, and a 2x2 pairwise
potential links it to its parent. Sum-product belief propagation (an upward pass, then a downward pass) computes exact
node marginals, and text blocks with a content probability above 0.5 form the main text. All potentials are learned
from labelled pages, in which only the text blocks are observed.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from hazeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slices,
    lists_to_ragged,
)
from hazeline.llm.corpus import IdSet
from hazeline.llm.page_tree import EDGE_KINDS, PRIOR_WEIGHTS, PageTree

# Prior log-potentials for a text, paragraph and container node having the same state as its parent.
_PRIOR_AGREEMENT = (1.0, 0.7, 0.3)

# Log-odds used to clamp a node to its observed label.
_OBSERVED_LOG_POTENTIAL = 60.0


class Potentials(NamedTuple):
    """CRF parameters: feature weights, and edge log-potentials indexed by edge kind, parent state and child state."""

    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def prior(cls) -> Self:
        """Return the default potentials, used when there are no labelled pages."""
        return cls(
            np.array(list(PRIOR_WEIGHTS.values())),
            np.multiply.outer(_PRIOR_AGREEMENT, np.eye(2)),
        )


class Forest:
    """A batch of page trees stored as flat arrays, so that message passing is vectorised per tree level."""

    def __init__(self, trees: Sequence[np.ndarray]) -> None:
        table = np.concatenate(trees)
        self.offsets = lengths_to_offsets(np.array([len(tree) for tree in trees]))
        parents, depths, self.kinds = table[:, :3].astype(np.int64).T
        self.parents = parents + self.offsets[offsets_to_row_indices(self.offsets)]
        self.features = table[:, 3:]
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[1:-1]

    def marginals(
        self, log_odds: np.ndarray, edge_potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and the joint distribution of its parent's state and its own.

        Unary potentials, messages and beliefs are all expressed as log-odds of content.
        """
        upward_beliefs = log_odds.copy()
        messages = np.zeros(len(log_odds))
        factors = edge_potentials[self.kinds]
        for level in reversed(self.levels):
            factors[level, :, 1] += upward_beliefs[level, None]
            by_parent = np.logaddexp(factors[level, :, 0], factors[level, :, 1])
            messages[level] = by_parent[:, 1] - by_parent[:, 0]
            np.add.at(upward_beliefs, self.parents[level], messages[level])
        beliefs = upward_beliefs
        joint = np.zeros_like(factors)
        for level in self.levels:
            pairwise = factors[level]
            pairwise[:, 1, :] += (beliefs[self.parents[level]] - messages[level])[
                :, None
            ]
            by_child = np.logaddexp(pairwise[:, 0, :], pairwise[:, 1, :])
            beliefs[level] = by_child[:, 1] - by_child[:, 0]
            joint[level] = np.exp(
                pairwise - np.logaddexp(by_child[:, 0], by_child[:, 1])[:, None, None]
            )
        return np.exp(-np.logaddexp(0, -beliefs)), joint


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield two node feature tables per labelled page: one as is, and one with its content declarations masked.

    The last column is the label: 1 for content, -1 for boilerplate, or 0 for an element (unobserved).
    """
    for page in (row for batch in slices(batches, "html") for row in batch.to_pylist()):
        tree = PageTree(page["html"])
        block_indices = [i for i, node in enumerate(tree.nodes) if node.text]
        labels = np.zeros(len(tree.nodes))
        labels[block_indices] = -1
        if page["label"] is None:
            labels[tree.declared()[1]] *= -1
        else:
            matcher = SequenceMatcher(
                None,
                [tree.nodes[i].text for i in block_indices],
                page["label"].split("\n"),
            )
            for start, _, length in matcher.get_matching_blocks():
                labels[block_indices[start : start + length]] = 1
        if page["label"] is not None or labels.max() > 0:
            tables = [
                np.column_stack([tree.features(masked), labels]).ravel()
                for masked in (False, True)
            ]
            yield pa.record_batch(
                {
                    "draw": [page["draw"]] * 2,
                    "nodes": pa.array(tables, pa.list_(pa.float32())),
                }
            )


def _maximise_likelihood(
    tables: list[np.ndarray], prior_strength: float, num_steps: int = 60
) -> Potentials:
    """Maximise the mean per-page log-likelihood with Adagrad, using L2 regularisation towards the prior.

    The gradient is the difference between the feature expectations with the labels clamped and unclamped.
    """
    forest = Forest([table[:, :-1] for table in tables])
    labels = np.concatenate(tables)[:, -1]
    kind_one_hot = np.eye(EDGE_KINDS)[forest.kinds].T
    prior = Potentials.prior()
    model = Potentials.prior()
    grad_sq_sums = [np.full_like(param, 1e-3) for param in model]
    for _ in range(num_steps):
        log_odds = forest.features @ model.weights
        unclamped = forest.marginals(log_odds, model.edges)
        clamped = forest.marginals(
            log_odds + _OBSERVED_LOG_POTENTIAL * labels, model.edges
        )
        grads = (
            (clamped[0] - unclamped[0]) @ forest.features,
            np.tensordot(kind_one_hot, clamped[1] - unclamped[1], 1),
        )
        for param, prior_mean, grad_sq_sum, grad in zip(
            model, prior, grad_sq_sums, grads
        ):
            regularised_grad = grad / len(tables) - prior_strength * (
                param - prior_mean
            )
            grad_sq_sum += regularised_grad * regularised_grad
            param += 0.1 * regularised_grad / np.sqrt(grad_sq_sum)
    return model


def fit_potentials(
    pages: DataFrame,
    label_column: str | None = None,
    max_training_pages: int = 300,
    max_page_bytes: int = 100_000,
    prior_strength: float = 0.1,
) -> Potentials:
    """Fit the CRF on a hash-based sample of up to `max_training_pages` distinct pages of at most `max_page_bytes`.

    `label_column` holds a page's ground-truth main text, one block per line, or null. If it is omitted, labels are
    derived from the markup of pages that declare an `<article>`. Each page is also included with its content
    declarations masked, so that the model generalises to pages without them. Returns the prior if no page is labelled.
    """
    has_label = (
        f"`{label_column}` IS NOT NULL"
        if label_column
        else "html RLIKE '<(?i:article)'"
    )
    label_expr = f"CAST({f'`{label_column}`' if label_column else 'NULL'} AS STRING)"
    labelled = pages.filter(
        f"octet_length(html) <= {max_page_bytes} AND {has_label}"
    ).selectExpr(
        "html", f"{label_expr} AS label", f"xxhash64(html, {label_expr}) AS draw"
    )
    sampled_hashes = IdSet(
        labelled.select("draw").distinct().orderBy("draw").limit(max_training_pages)
    )
    examples = (
        sampled_hashes.keep(labelled, "draw")
        .distinct()
        .mapInArrow(_build_training_examples, "draw BIGINT, nodes ARRAY<FLOAT>")
        .toArrow()
    )
    if not len(examples):
        return Potentials.prior()
    values, offsets = lists_to_ragged(examples.sort_by("draw")["nodes"])
    tables = [
        nodes.reshape(-1, len(PRIOR_WEIGHTS) + 4)
        for nodes in np.split(values, offsets[1:-1])
    ]
    return _maximise_likelihood(tables, prior_strength)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], model: Potentials
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        trees = [PageTree(html) for html in batch["html"].to_pylist()]
        forest = Forest([np.array(tree.features(), np.float64) for tree in trees])
        probs, _ = forest.marginals(forest.features @ model.weights, model.edges)
        texts, certainties = [], []
        for tree, tree_probs in zip(trees, np.split(probs, forest.offsets[1:-1])):
            blocks = [
                (node.text, prob)
                for node, prob in zip(tree.nodes, tree_probs.tolist())
                if node.text
            ]
            texts.append("\n".join(text for text, prob in blocks if prob > 0.5))
            certainties.append(
                min((max(prob, 1 - prob) for _, prob in blocks), default=1.0)
            )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "certainty": certainties,
            }
        )


def extract_main_text(pages: DataFrame, model: Potentials) -> DataFrame:
    """Extract the main text from each page's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block (including `<br>`) is collapsed to one space, and blocks
    are joined with newlines in page order. Returns one row per input row with `page_id`, `url`, `text`, `n_chars` and
    `certainty` (the lowest confidence of any block's classification). Null or empty HTML yields empty text, and malformed
    markup is parsed on a best-effort basis. Rows with a null or duplicate `page_id` or `url` are processed normally.
    """
    html = make_valid_utf8(coalesce("html", lit(""))).alias("html")
    inputs = pages.select(
        col("page_id").cast("BIGINT"), col("url").cast("STRING"), html
    )
    extracted = inputs.mapInArrow(
        partial(_extract_text_batches, model=model),
        "page_id BIGINT, url STRING, text STRING, certainty DOUBLE",
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars", "certainty"
    )
