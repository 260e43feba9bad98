"""A small convolutional text classifier (Kim 2014) over hashed word embeddings.

A word's vector is the sum of several embedding rows, indexed by hashes of the word and its
prefixes, so inflected forms share rows and a single collision has little effect. Convolution
filters of several widths are max-pooled over the whole text and fed to a logistic output unit.
"""

import io
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tensortables.llm import segments, words

BUCKETS = 1 << 20
DIMENSIONS = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)

_PREFIX_BYTES = (4, 6)
_MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
# All filters are stored at the maximum width. This mask zeroes the unused taps of narrower ones.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < DIMENSIONS * FILTER_WIDTHS[:, None]
)

_WINDOWS_PER_CHUNK = 1 << 13
_BATCH_SIZE = 32
_RATE = 0.05
_EMBEDDING_RATE = 1.0
_WEIGHT_DECAY = 1e-4
# Embeddings that are still within the initialization noise after training are set to zero.
_NOISE, _NOISE_LIMIT = 0.01, 0.04


class Texts(NamedTuple):
    """Encoded texts. ``tokens`` indexes ``buckets``, which has a padding row followed by one row
    per distinct word. Each text is left-padded so that no filter window spans two texts.
    """

    buckets: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        word_ids, tokens = segments.factorize(
            self.tokens[segments.ranges(self.bounds[indices], sizes)]
        )
        return Texts(self.buckets[word_ids], tokens, segments.sizes_to_bounds(sizes))


class Network(NamedTuple):
    """Model parameters. The embedding table takes 32 MiB regardless of the training data."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "Network":
        """Deserialize a network."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the network. Most embeddings are zero, so the table compresses well."""
        np.savez_compressed(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        windows = self._windows(texts)
        starts = texts.bounds[:-1]
        pooled = np.full((len(starts), len(self.filters)), -np.inf)
        for offset in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = np.ascontiguousarray(windows[offset : offset + _WINDOWS_PER_CHUNK])
            lo, hi = np.searchsorted(starts, [offset, offset + len(chunk) - 1], "right")
            text_slice = slice(lo - 1, hi)
            local_starts = np.maximum(starts[text_slice] - offset, 0)
            chunk_max = np.maximum.reduceat(
                self.filters @ chunk.T, local_starts, axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return self._output(pooled)[1]

    def gradients(
        self, texts: Texts, labels: np.ndarray
    ) -> tuple[np.ndarray, "Network"]:
        """Return the embedding rows to update and the gradient of the mean log loss."""
        windows = np.ascontiguousarray(self._windows(texts))
        feature_maps = np.split(self.filters @ windows.T, texts.bounds[1:-1], axis=1)
        max_indices = (
            np.array([fmap.argmax(axis=1) for fmap in feature_maps])
            + texts.bounds[:-1, None]
        )
        max_windows = windows[max_indices]
        hidden, probabilities = self._output((max_windows * self.filters).sum(axis=2))

        logit_grads = (probabilities - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        positions = (max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        tokens = np.pad(texts.tokens, (0, _MAX_FILTER_WIDTH - 1))[positions]
        word_grads = (pooled_grads[:, :, None] * self.filters).reshape(-1, DIMENSIONS)[
            tokens > 0
        ]
        return texts.buckets[tokens[tokens > 0]], Network(
            embeddings=word_grads[:, None],
            filters=np.einsum("tf,tfw->fw", pooled_grads, max_windows) * _FILTER_MASK,
            filter_biases=pooled_grads.sum(axis=0),
            weights=logit_grads @ hidden,
            bias=logit_grads.sum(keepdims=True),
        )

    def _windows(self, texts: Texts) -> np.ndarray:
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in texts.buckets.T)
        vectors[0] = 0
        flat = vectors.take(
            np.pad(texts.tokens, (0, _MAX_FILTER_WIDTH - 1)), axis=0
        ).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(
            flat, _MAX_FILTER_WIDTH * DIMENSIONS
        )
        return windows[::DIMENSIONS]

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0).astype(np.float64)
        return hidden, np.exp(-np.logaddexp(0, -(hidden @ self.weights + self.bias)))


def encode(batches: Sequence[pa.RecordBatch]) -> Texts:
    """Encode the ``text`` column. Words are runs of letters, digits and non-ASCII characters."""
    buckets = [np.zeros((1, 2 + len(_PREFIX_BYTES)), np.int32)]
    tokens = []
    counts = []
    for chunk in words.chunk_batches(batches):
        spans = words.split(chunk["text"], words.NOT_ALPHANUMERIC)
        hashes, codes = segments.factorize(spans.hashes())
        tokens.append(codes + sum(map(len, buckets)))
        span_indices = np.empty(len(hashes), np.intp)
        span_indices[codes] = np.arange(len(codes))
        distinct = spans._replace(
            starts=spans.starts[span_indices], lengths=spans.lengths[span_indices]
        )
        prefix_hashes = [
            words.mix64(distinct.heads(size) + (size << 56)) for size in _PREFIX_BYTES
        ]
        buckets.append(
            (np.column_stack([hashes, hashes >> 32, *prefix_hashes]) % BUCKETS).astype(
                np.int32
            )
        )
        counts.append(spans.counts())
    counts = np.concatenate(counts)
    bounds = segments.sizes_to_bounds(counts + _MAX_FILTER_WIDTH - 1)
    padded = np.zeros(bounds[-1], np.int32)
    padded[segments.ranges(bounds[:-1] + _MAX_FILTER_WIDTH - 1, counts)] = (
        np.concatenate(tokens)
    )
    return Texts(np.concatenate(buckets), padded, bounds)


def constant_network(probability: float) -> Network:
    """Return a network that predicts the same probability for every text."""
    shapes = (
        (BUCKETS, DIMENSIONS),
        _FILTER_MASK.shape,
        len(_FILTER_MASK),
        len(_FILTER_MASK),
        1,
    )
    network = Network(*(np.zeros(shape, np.float32) for shape in shapes))
    network.bias[:] = np.log(probability / (1 - probability))
    return network


def train(texts: Texts, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train a network for ``steps`` mini-batches. ``labels`` must contain both classes."""
    rng = np.random.default_rng(seed)
    network = constant_network(labels.mean())
    network.embeddings[:] = _NOISE * rng.standard_normal(
        (BUCKETS, DIMENSIONS), np.float32
    )
    # Max pooling backpropagates to one window per filter, so random initialization would find
    # predictive words only by chance. Initialize one channel with naive Bayes log odds instead.
    network.embeddings[:, 0] = _weighted_log_odds(texts, labels)
    network.filters[:] = rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
    network.filters[:, ::DIMENSIONS] = np.abs(network.filters[:, ::DIMENSIONS])
    network.filter_biases[:], network.weights[:] = 0.1, 0.3

    adagrad_sums = [np.full_like(parameter, 1e-8) for parameter in network[1:]]
    n_epochs = math.ceil(steps * _BATCH_SIZE / len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    for batch in order[: steps * _BATCH_SIZE].reshape(steps, _BATCH_SIZE):
        rows, gradients = network.gradients(texts.take(batch), labels[batch])
        np.subtract.at(
            network.embeddings, rows, np.float32(_EMBEDDING_RATE * gradients.embeddings)
        )
        for parameter, gradient, adagrad_sum in zip(
            network[1:], gradients[1:], adagrad_sums
        ):
            gradient = gradient + _WEIGHT_DECAY * parameter
            adagrad_sum += gradient**2
            parameter -= _RATE * gradient / np.sqrt(adagrad_sum)
    network.embeddings[np.abs(network.embeddings).max(axis=1) <= _NOISE_LIMIT] = 0
    return network


def _weighted_log_odds(texts: Texts, labels: np.ndarray) -> np.ndarray:
    """Return each bucket's log odds ratio for label 1, floored at 0 and weighted by confidence."""
    counts = np.zeros((2, BUCKETS))
    for label, tokens in zip(labels, np.split(texts.tokens, texts.bounds[1:-1])):
        np.add.at(counts[label], texts.buckets[np.unique(tokens)[1:]].ravel(), 1.0)
    totals = counts.sum(axis=1, keepdims=True) + 1
    priors = totals / totals.sum()
    positive_buckets = np.flatnonzero(counts[1])
    counts = counts[:, positive_buckets]
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(axis=0)))
    ).sum(axis=0)
    log_rates = np.log(counts / priors + 2)
    confidence = 1 / (1 + len(positive_buckets) * np.exp(-log_likelihood_ratio))
    log_odds = np.zeros(BUCKETS, np.float32)
    log_odds[positive_buckets] = np.maximum(log_rates[1] - log_rates[0], 0) * confidence
    return log_odds
