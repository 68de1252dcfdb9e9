"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020) using a small fixed-window neural network.

The network predicts a token from its left and right context using embeddings, one tanh layer and a two-level
hierarchical softmax: first over classes of 64 tokens, then within the class. It is trained on all documents with local
updates and model averaging, so the worker count scales with the corpus while shard size and model size stay constant.

An out-of-vocabulary word is scored in parts: the network predicts its word shape, and a spelling model fitted on all
documents predicts each of its bytes and the end of the word. In a context window, it is represented by its shape.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import repartition_and_group
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import ragged_to_binary, mix64, offsets_to_row_indices, slices
from hazeline.llm.corpus import select_texts
from hazeline.llm.spelling import SpellingModel
from hazeline.llm.vocabulary import PADDING, Vocabulary

_TOKENS_PER_CLASS = 64
_SCORING_BATCH_SIZE = 1024
_WINDOWS_PER_ROW = 1024

# Workers emit parameters as fixed-point integers, so that the sum doesn't depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class MaskedModelConfig:
    """Network dimensions and training hyperparameters.

    The context is `reach` tokens on each side. A fraction `mask_rate` of each document's positions is sampled for
    training and split across `averagings` rounds. In each round, a worker runs `epochs` passes over about
    `worker_windows` windows.
    """

    vocabulary_size: int = 4096
    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    mask_rate: float = 0.15
    averagings: int = 4
    worker_windows: int = 400_000
    epochs: int = 1
    batch: int = 1024
    learning_rate: float = 0.1
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), np.float32))
    return logits


def _iter_class_slices(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(np.diff(classes, prepend=-1)).tolist()
    return (
        (classes[start], slice(start, end))
        for start, end in pairwise([*starts, len(classes)])
    )


class WindowNetwork:
    """A feed-forward network whose layers are views into one flat `parameters` vector.

    Each input window is a row of tokens centred on the target.
    """

    def __init__(
        self, settings: MaskedModelConfig, parameters: np.ndarray | None = None
    ) -> None:
        num_classes = math.ceil(settings.vocabulary_size / _TOKENS_PER_CLASS)
        shapes = [
            (settings.vocabulary_size, settings.embedding),
            (2 * settings.reach * settings.embedding, settings.hidden),
            (settings.hidden, num_classes),
            (num_classes,),
            (num_classes, settings.hidden, _TOKENS_PER_CLASS),
            (num_classes, _TOKENS_PER_CLASS),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.settings = settings
        self.parameters = (
            np.zeros(ends[-1], np.float32)
            if parameters is None
            else parameters.astype(np.float32)
        )
        layers = (
            chunk.reshape(shape)
            for chunk, shape in zip(np.split(self.parameters, ends[:-1]), shapes)
        )
        (
            self.embeddings,
            self.to_hidden,
            self.to_class,
            self.class_bias,
            self.to_token,
            self.token_bias,
        ) = layers

    def initialise(self, targets: np.ndarray) -> None:
        """Initialise the biases from target frequencies, and the lower layers randomly with a seed all workers share."""
        rng = np.random.default_rng(self.settings.seed)
        self.embeddings[:] = rng.normal(0, 0.1, self.embeddings.shape)
        self.to_hidden[:] = rng.normal(
            0, len(self.to_hidden) ** -0.5, self.to_hidden.shape
        )
        counts = (np.bincount(targets, minlength=self.token_bias.size) + 0.5).reshape(
            self.token_bias.shape
        )
        self.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        self.token_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))

    def _by_class(self, windows: np.ndarray) -> np.ndarray:
        return np.argsort(
            windows[:, self.settings.reach] // _TOKENS_PER_CLASS, kind="stable"
        )

    def _split(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split windows into the context tokens, the target's class and the target's index within that class."""
        radius = self.settings.reach
        token_ids = windows.astype(np.intp)
        return np.delete(token_ids, radius, axis=1), *np.divmod(
            token_ids[:, radius], _TOKENS_PER_CLASS
        )

    def _forward(
        self, context: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self.embeddings.take(context, axis=0).reshape(len(context), -1)
        hidden = np.tanh(inputs @ self.to_hidden)
        token_logits = np.concatenate(
            [
                hidden[rows] @ self.to_token[class_id] + self.token_bias[class_id]
                for class_id, rows in _iter_class_slices(classes)
            ]
        )
        return (
            inputs,
            hidden,
            _softmax(hidden @ self.to_class + self.class_bias),
            _softmax(token_logits),
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target given its context."""
        order = self._by_class(windows)
        log_probs = np.empty(len(windows))
        for start in range(0, len(order), _SCORING_BATCH_SIZE):
            batch_indices = order[start : start + _SCORING_BATCH_SIZE]
            context, classes, token_indices = self._split(windows[batch_indices])
            *_, class_probs, token_probs = self._forward(context, classes)
            rows = np.arange(len(batch_indices))
            log_probs[batch_indices] = np.log(class_probs[rows, classes]) + np.log(
                token_probs[rows, token_indices]
            )
        return log_probs

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood."""
        context, classes, token_indices = self._split(windows[self._by_class(windows)])
        inputs, hidden, class_error, token_error = self._forward(context, classes)
        class_error[np.arange(len(windows)), classes] -= 1
        token_error[np.arange(len(windows)), token_indices] -= 1
        grad = WindowNetwork(self.settings)
        hidden_error = class_error @ self.to_class.T
        grad.to_class[:], grad.class_bias[:] = hidden.T @ class_error, class_error.sum(
            axis=0
        )
        for class_id, rows in _iter_class_slices(classes):
            grad.to_token[class_id], grad.token_bias[class_id] = hidden[
                rows
            ].T @ token_error[rows], token_error[rows].sum(axis=0)
            hidden_error[rows] += token_error[rows] @ self.to_token[class_id].T
        hidden_error *= 1 - hidden * hidden
        grad.to_hidden[:] = inputs.T @ hidden_error
        flat_indices = context[:, :, None] * self.settings.embedding + np.arange(
            self.settings.embedding
        )
        np.add.at(
            grad.embeddings.ravel(),
            flat_indices.ravel(),
            (hidden_error @ self.to_hidden.T).ravel(),
        )
        return grad.parameters

    def learn(self, windows: np.ndarray, learning_rate: float) -> None:
        """Train with Adagrad on shuffled mini-batches."""
        rng = np.random.default_rng(self.settings.seed)
        grad_sq_sum = np.ones_like(self.parameters)
        for _ in range(self.settings.epochs):
            for batch_indices in np.array_split(
                rng.permutation(len(windows)),
                math.ceil(len(windows) / self.settings.batch),
            ):
                grad = self.gradient(windows[batch_indices])
                grad_sq_sum += grad * grad
                self.parameters -= learning_rate * grad / np.sqrt(grad_sq_sum)


@dataclass(frozen=True)
class MaskedModel:
    """A fitted network with its vocabulary and spelling model. Its size depends on the alphabet, not the corpus size."""

    vocabulary: Vocabulary
    settings: MaskedModelConfig
    parameters: np.ndarray | None
    spelling: SpellingModel


def _build_context_windows(
    tokens: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the context window centred on each token, padded at document boundaries."""
    starts = np.arange(len(tokens)) + radius * offsets_to_row_indices(offsets)
    padded = np.full(len(tokens) + radius * len(offsets) + 1, PADDING, np.uint16)
    padded[starts + radius] = tokens
    return sliding_window_view(padded, 2 * radius + 1)[starts]


def _sample_masked_windows(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    settings: MaskedModelConfig,
) -> Iterator[pa.RecordBatch]:
    """Sample each document's masked windows into bounded-size rows, each with a `key` derived only from the document."""
    for batch in slices(batches):
        tokens, offsets = vocabulary.encode(batch["text"])
        windows = _build_context_windows(tokens, offsets, settings.reach)
        doc_indices = offsets_to_row_indices(offsets)
        hashes = mix64(
            (
                batch["seed"].to_numpy()[doc_indices]
                + np.arange(len(doc_indices))
                - offsets[doc_indices]
            ).view(np.uint64)
        )
        masked = np.flatnonzero(hashes >> 32 < settings.mask_rate * (1 << 32))
        rank_in_doc = (
            np.arange(len(masked))
            - np.searchsorted(masked, offsets)[doc_indices[masked]]
        )
        row_starts = np.flatnonzero(rank_in_doc % _WINDOWS_PER_ROW == 0)
        packed = ragged_to_binary(
            windows[masked].ravel(),
            np.append(row_starts, len(masked)) * windows.shape[1],
        )
        yield pa.record_batch(
            {
                "key": (mix64(hashes[masked[row_starts]]) >> 1).view(np.int64),
                "windows": packed,
            }
        )


def _train_and_average(
    samples: DataFrame,
    settings: MaskedModelConfig,
    parameters: np.ndarray | None,
    learning_rate: float,
) -> np.ndarray | None:
    """Train one model per worker shard, starting from `parameters`, and average the resulting parameters in Spark."""

    def train_shard(shard: pa.Table) -> pa.Table:
        packed = b"".join(shard.sort_by("key")["windows"].to_pylist())
        windows = np.frombuffer(packed, np.uint16).reshape(-1, 2 * settings.reach + 1)
        network = WindowNetwork(settings, parameters)
        if parameters is None:
            network.initialise(windows[:, settings.reach])
        network.learn(windows, learning_rate)
        values = np.rint(network.parameters * _FIXED_POINT_SCALE).astype(np.int64)
        return pa.table({"place": np.arange(len(values)), "value": values})

    worker_parameters = repartition_and_group(samples, "worker").applyInArrow(
        train_shard, "place BIGINT, value BIGINT"
    )
    means = (
        worker_parameters.groupBy("place")
        .agg(*to_columns(f"sum(value) / count(*) / {_FIXED_POINT_SCALE} AS mean"))
        .toArrow()
    )
    return means.sort_by("place")["mean"].to_numpy() if len(means) else parameters


def fit_masked_model(
    docs: DataFrame, settings: MaskedModelConfig = MaskedModelConfig()
) -> MaskedModel:
    """Fit the vocabulary, spelling model and network on all documents. The result is independent of partitioning.

    If the corpus has no words, all tokens are equally likely and the spelling model contributes zero log-probability.
    """
    texts = select_texts(docs, f"xxhash64(doc_id, text, {settings.seed}) AS seed")
    vocabulary = Vocabulary.count(texts, settings.vocabulary_size)
    sample_windows = partial(
        _sample_masked_windows, vocabulary=vocabulary, settings=settings
    )
    samples = materialize(
        texts.mapInArrow(sample_windows, "key BIGINT, windows BINARY").selectExpr(
            "*", "length(windows) AS bytes"
        )
    )
    num_windows = (samples.agg(*to_columns("sum(bytes)")).first()[0] or 0) // (
        4 * settings.reach + 2
    )
    num_workers = num_windows // (settings.averagings * settings.worker_windows) + 1
    parameters = None
    for step in range(settings.averagings):
        # Deduplicate first: identical rows share a key and would all be sent to the same worker.
        step_samples = (
            samples.filter(f"key % {settings.averagings} = {step}")
            .select("key", "windows")
            .distinct()
        )
        sharded = step_samples.selectExpr(
            "*", f"key DIV {settings.averagings} % {num_workers} AS worker"
        )
        parameters = _train_and_average(
            sharded, settings, parameters, settings.learning_rate / math.sqrt(step + 1)
        )
    return MaskedModel(vocabulary, settings, parameters, SpellingModel.count(texts))


def _score(
    batches: Iterator[pa.RecordBatch], model: MaskedModel
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.settings, model.parameters)
    for batch in slices(batches):
        words = model.vocabulary.read(batch["text"])
        windows = _build_context_windows(
            words.tokens, words.offsets, model.settings.reach
        )
        offsets = words.offsets
        network_scores = np.bincount(
            offsets_to_row_indices(offsets),
            network.log_probabilities(windows),
            len(batch),
        )
        scores = network_scores + model.spelling.log_probabilities(words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "pseudo_log_likelihood": scores,
            }
        )


def compute_pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Sum each document's masked-token and out-of-vocabulary spelling log-probabilities, without a shuffle.

    Returns one row per input row with `doc_id`, `n_tokens`, `pseudo_log_likelihood` (in nats) and `pseudo_perplexity`.
    Null or blank text has 0 tokens, a log-likelihood of 0 and a null perplexity. Rows with a null or duplicate `doc_id`
    are scored normally. The log-likelihood is always finite, but the perplexity overflows to infinity when the mean
    loss exceeds 709 nats per word, which can happen with blobs.
    """
    schema = "doc_id BIGINT, n_tokens BIGINT, pseudo_log_likelihood DOUBLE"
    scored = select_texts(docs).mapInArrow(partial(_score, model=model), schema)
    return scored.selectExpr(
        "*", "exp(-try_divide(pseudo_log_likelihood, n_tokens)) AS pseudo_perplexity"
    )
