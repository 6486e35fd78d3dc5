"""A NumPy CNN text classifier, based on Kim, "CNNs for Sentence Classification" (2014).

Each word vector is the sum of hashed embeddings of the word and its prefixes, so words with the
same stem share parameters. The model applies convolution filters of several widths, max-pools each
filter over the whole text, and feeds the pooled values to a logistic output unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chargebook.llm.hashing import (
    RaggedArray,
    bucket_indices,
    code_points,
    piecewise,
    make_span_hasher,
    word_spans,
)
from chargebook.llm.learning import sigmoid, distinct_features

BUCKET_BITS = 19

_STEM_LENGTHS = (3, 4, 5, 6)
_DIMENSIONS = 8
_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_TEXTS_PER_STEP = 32
_WINDOWS_PER_PASS = 2**15


@piecewise
def word_buckets(texts: list[str]) -> RaggedArray:
    """Return one row per word with the hash buckets of the word and its stems. 0 is padding."""
    characters = code_points(map(str.lower, texts))
    starts, ends = word_spans(characters.values)
    hash_spans = make_span_hasher(characters.values)
    buckets = np.zeros((len(starts), 1 + len(_STEM_LENGTHS)), np.int32)
    buckets[:, 0] = np.maximum(
        bucket_indices(~hash_spans(starts, ends), BUCKET_BITS), 1
    )
    for column, length in enumerate(_STEM_LENGTHS, 1):
        long_enough = np.flatnonzero(ends - starts >= length)
        stem_hashes = hash_spans(starts[long_enough], starts[long_enough] + length)
        buckets[long_enough, column] = np.maximum(
            bucket_indices(stem_hashes, BUCKET_BITS), 1
        )
    return characters.at(starts, buckets)


def buckets_present(texts: list[str]) -> RaggedArray:
    words = word_buckets(texts)
    flat_buckets = RaggedArray(
        words.values.ravel(), words.bounds * words.values.shape[1]
    )
    return distinct_features(flat_buckets, bits=BUCKET_BITS)


@dataclass(frozen=True)
class TextNetwork:
    """A text CNN and its parameters. Each bank in `filters` has shape (width, filters, dimensions)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def initial(counts: np.ndarray) -> TextNetwork:
        """Initialize a network from each bucket's document frequency in classes 0 and 1.

        Max pooling propagates gradients only to the highest-scoring words, so random initialization
        rarely finds one predictive word among thousands. The first embedding dimension therefore
        starts as a conservative estimate of how strongly the bucket predicts class 1, and the
        filters start with extra weight on that dimension.
        """
        rng = np.random.default_rng(0)
        embeddings = np.zeros((counts.shape[1], _DIMENSIONS), np.float32)
        embeddings[1:, 0] = (np.maximum(counts[1] - 1, 0) / (counts.sum(axis=0) + 2))[
            1:
        ] ** 2
        filters = []
        for width in _WIDTHS:
            bank = rng.normal(0, 0.2, (width, _FILTERS_PER_WIDTH, _DIMENSIONS))
            bank[:, :, 0] += 1 / width
            filters.append(bank.astype(np.float32))
        num_filters = len(_WIDTHS) * _FILTERS_PER_WIDTH
        biases = rng.uniform(-0.5, 0, num_filters)
        return TextNetwork(
            embeddings, filters, biases, np.full(num_filters, 0.1), np.array([-2.0])
        )

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_biases, self.weights, self.bias]

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.probabilities(word_buckets(texts))

    def probabilities(self, words: RaggedArray) -> np.ndarray:
        pooled = self._strongest(*_pad_and_concatenate(words))
        # Unlike a matrix product, this sums in the same order regardless of position in the batch.
        return sigmoid(sum((self._activations(pooled) * self.weights).T, self.bias))

    def gradients(
        self,
        words: RaggedArray,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return (dense gradients, embedding indices, embedding gradients) for the mean log loss.

        Texts are weighted by `sample_weights`, or equally by default. Only the windows selected by
        max pooling have a gradient, so no others are kept in memory.
        """
        buckets, spans = _pad_and_concatenate(words)
        argmax, pooled = self._peaks(buckets, spans)
        activations = self._activations(pooled)
        loss_weights = (
            1 / len(labels)
            if sample_weights is None
            else sample_weights / sample_weights.sum()
        )
        logit_grads = (
            sigmoid(activations @ self.weights + self.bias) - labels
        ) * loss_weights
        pooled_grads = np.outer(logit_grads, self.weights) * (activations > 0)

        filter_grads = []
        window_buckets = []
        vector_grads = []
        per_bank = (
            np.hsplit(values, len(self.filters)) for values in (argmax, pooled_grads)
        )
        for bank, bank_argmax, upstream in zip(self.filters, *per_bank):
            windows = bank_argmax + np.arange(len(bank))[:, None, None]
            window_buckets.append(buckets[windows.ravel()])
            vectors = self._vectors(window_buckets[-1]).reshape(
                *windows.shape, _DIMENSIONS
            )
            filter_grads.append(np.einsum("tf,wtfd->wfd", upstream, vectors))
            vector_grads.append(
                np.einsum("tf,wfd->wtfd", upstream, bank).reshape(-1, _DIMENSIONS)
            )
        unique_buckets, inverse = np.unique(
            np.concatenate(window_buckets), return_inverse=True
        )
        embedding_grads = np.zeros((len(unique_buckets), _DIMENSIONS))
        np.add.at(embedding_grads, inverse, np.concatenate(vector_grads)[:, None])
        dense_grads = [
            *filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            unique_buckets[unique_buckets > 0],
            embedding_grads[unique_buckets > 0],
        )

    def _strongest(self, buckets: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Max-pool each filter's feature map over each text."""
        pooled = np.full((len(spans), len(self.weights)), -np.inf)
        for _, feature_maps, text_indices, chunk_spans in self._passes(buckets, spans):
            chunk_max = np.maximum.reduceat(feature_maps, chunk_spans.ravel(), axis=1)
            pooled[text_indices] = np.maximum(pooled[text_indices], chunk_max[:, ::2].T)
        return pooled

    def _peaks(
        self, buckets: np.ndarray, spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the argmax and maximum of each filter per text. Ties go to the first position."""
        pooled = np.full((len(spans), len(self.weights)), -np.inf)
        argmax = np.zeros(pooled.shape, np.int64)
        for offset, feature_maps, text_indices, chunk_spans in self._passes(
            buckets, spans
        ):
            for i, (start, end) in zip(text_indices, chunk_spans):
                chunk_argmax = start + feature_maps[:, start:end].argmax(axis=1)
                chunk_max = feature_maps[np.arange(len(feature_maps)), chunk_argmax]
                argmax[i] = np.where(
                    chunk_max > pooled[i], offset + chunk_argmax, argmax[i]
                )
                pooled[i] = np.maximum(chunk_max, pooled[i])
        return argmax, pooled

    def _passes(
        self, buckets: np.ndarray, spans: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (offset, feature maps, text indices, relative spans) per bounded chunk of windows."""
        for offset in range(0, spans.max(initial=0), _WINDOWS_PER_PASS):
            vectors = self._vectors(
                buckets[offset : offset + _WINDOWS_PER_PASS + max(_WIDTHS)]
            )
            chunk_spans = np.clip(spans - offset, 0, _WINDOWS_PER_PASS)
            text_indices = np.flatnonzero(chunk_spans[:, 0] < chunk_spans[:, 1])
            yield offset, self._responses(vectors), text_indices, chunk_spans[
                text_indices
            ]

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in buckets.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute feature maps with one row per filter and one column per window start position."""
        num_windows = len(vectors) - max(_WIDTHS) + 1
        return np.concatenate(
            [
                sum(
                    taps @ vectors[shift : shift + num_windows].T
                    for shift, taps in enumerate(bank)
                )
                for bank in self.filters
            ]
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)


def fit_network(
    network: TextNetwork,
    texts: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    dense_lr: float = 0.01,
    embedding_lr: float = 0.5,
) -> None:
    """Train in place on random mini-batches, using SGD for embeddings and Adam for the rest."""
    rng = np.random.default_rng(0)
    moments = [np.zeros((2, *param.shape)) for param in network.dense_parameters]
    for step in range(1, steps + 1):
        batch_indices, sample_weights = np.unique_counts(
            rng.integers(len(texts), size=_TEXTS_PER_STEP)
        )
        batch_texts = [texts[i] for i in batch_indices]
        words = RaggedArray.of_sizes(np.concatenate(batch_texts), map(len, batch_texts))
        dense_grads, buckets, embedding_grads = network.gradients(
            words, labels[batch_indices], sample_weights
        )
        lr_decay = 1 - (step - 1) / steps
        network.embeddings[buckets] -= lr_decay * embedding_lr * embedding_grads
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network.dense_parameters, dense_grads, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            grad_rms = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
            param -= lr_decay * dense_lr * exp_avg / (1 - 0.9**step) / grad_rms


def _pad_and_concatenate(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all words with padding between texts, and each text's [start, end) window span."""
    padded = words.padded(max(_WIDTHS) + 1)
    starts = padded.bounds[:-1]
    return padded.values, np.column_stack([starts, starts + np.maximum(words.sizes, 1)])
