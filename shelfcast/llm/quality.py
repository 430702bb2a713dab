"""Document quality scoring with a small byte-level convolutional network, implemented in NumPy.

The full text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer. The activations are then mean- and max-pooled across chunks to produce a
single probability. The text is the only input.

Edge cases: null text is scored as an empty string, which is one chunk of padding. Every row is scored,
including duplicates, regardless of id. Unless the labels include both classes, every score is the smoothed
positive rate. Empty input returns an empty result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import Texts, sizes_to_offsets, concat_ranges
from shelfcast.llm.training import labelled_sample, prior_log_odds, score_with, sigmoid

CHUNK_BYTES = 128
OVERLAP_BYTES = 16
FILTER_BYTES = 4

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_PADDING_ID = 256
_CHUNKS_PER_BATCH = 24
_DOCS_PER_STEP, _LEARNING_RATE = 16, 0.02
# Fitted weights are rounded to multiples of this step so that matrix products are exact. Scores are then
# independent of batch composition, so a retried task keeps the same rows.
_QUANTISATION_STEP = 2.0**-7


class ByteNetwork(NamedTuple):
    """Network weights. Call an instance on texts to get their predicted probabilities."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network with random weights and a zeroed output layer."""
        fan_in = FILTER_BYTES * _EMBEDDING
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN))
        weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            hidden - hidden.mean(axis=0),
            np.zeros(_HIDDEN),
            np.zeros(2 * _HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 400, seed: int = 0
    ) -> "ByteNetwork":
        """Train with Adam on class-balanced batches, then correct the output bias for the true class prior.

        Each text is augmented with a short excerpt. Otherwise padding would be so rare in training that the
        network would confuse short texts with repetitive ones, since both produce few activation peaks.
        """
        rng = np.random.default_rng(seed)
        network, class_indices = cls.initial(rng), [
            np.flatnonzero(labels == label) for label in (0, 1)
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
            batch = np.concatenate(
                [rng.choice(indices, _DOCS_PER_STEP // 2) for indices in class_indices]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = network.gradient(
                _augment_with_excerpts(texts.take(batch), rng),
                np.tile(labels[batch], 2),
            )
            for param, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        network = cls(
            *(
                np.round(param / _QUANTISATION_STEP) * _QUANTISATION_STEP
                for param in network
            )
        )
        return network._replace(
            output_bias=network.output_bias + prior_log_odds(labels)
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = chunk_texts(texts)
        pooled = np.vstack(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return self._probability(
            _mean_max_pool(self._judge(pooled.astype(float)), offsets)
        )

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean logistic loss with respect to every weight."""
        chunks, offsets = chunk_texts(texts)
        peak_positions = np.vstack(
            [self._responses(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        # With max pooling, only each filter's argmax window contributes to the gradient.
        peak_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], peak_positions
        ]
        windows = self.embedding.take(peak_bytes, axis=0).reshape(
            len(chunks), _FILTERS, -1
        )
        pooled = np.einsum("cfw,wf->cf", windows, self.filters)
        activations = self._judge(pooled)
        doc_features = _mean_max_pool(activations, offsets)

        grad_logits = (self._probability(doc_features) - labels) / len(labels)
        chunk_counts = np.diff(offsets)
        doc_index = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        grad_mean, grad_max = np.split(grad_logits[:, None] * self.output, 2, axis=1)
        is_max = activations == doc_features[doc_index, _HIDDEN:]
        grad_activations = (grad_mean / chunk_counts[:, None])[doc_index] + is_max * (
            grad_max / np.add.reduceat(1 * is_max, offsets[:-1])
        )[doc_index]
        grad_hidden = (grad_activations * (1 - activations**2)).astype(pooled.dtype)
        grad_pooled = grad_hidden @ self.hidden.T
        # Accumulate the gradient for each byte value at each position of each filter.
        n_positions = _FILTERS * FILTER_BYTES
        flat_indices = peak_bytes.reshape(len(chunks), n_positions).astype(
            int
        ) * n_positions + np.arange(n_positions)
        grad_bytes = np.bincount(
            flat_indices.ravel(),
            np.repeat(grad_pooled, FILTER_BYTES),
            len(self.embedding) * n_positions,
        )
        return ByteNetwork(
            grad_bytes.reshape(-1, n_positions)
            @ self.filters.T.reshape(n_positions, _EMBEDDING),
            np.einsum("cfw,cf->wf", windows, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ doc_features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (position, chunk, filter)."""
        windows = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_BYTES, axis=0), axis=0
        )
        return windows.reshape(len(windows), len(chunks), -1) @ self.filters

    def _judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _probability(self, doc_features: np.ndarray) -> np.ndarray:
        return sigmoid((doc_features * self.output).sum(axis=1) + self.output_bias)


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, returning one row of bytes per chunk and each text's row offsets.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    data, offsets = Texts.of(texts)
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // stride) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride,
        np.repeat(last_start, counts),
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[starts + np.repeat(offsets[:-1], counts)].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(sizes, counts)[:, None]] = _PADDING_ID
    return chunks, sizes_to_offsets(counts)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 24 << 20
) -> ByteNetwork:
    """Train on ``labels.quality`` using a sample of at most ``max_rows`` full texts and ``max_bytes`` in total."""
    return ByteNetwork.fit(
        *labelled_sample(docs, labels, "quality", max_rows, max_bytes)
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that the document is high quality."""
    return docs.select("doc_id", score_with(network).alias("score"))


def _augment_with_excerpts(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Return the texts followed by a random excerpt of each, shorter than one chunk."""
    data, offsets = Texts.of(texts)
    sizes = np.minimum(np.diff(offsets), rng.integers(CHUNK_BYTES, size=len(texts)))
    excerpts = data[
        concat_ranges(
            rng.integers(offsets[:-1], offsets[1:] - sizes, endpoint=True), sizes
        )
    ]
    return Texts(
        np.append(data, excerpts),
        np.append(offsets[:-1], len(data) + sizes_to_offsets(sizes)),
    ).to_arrow()


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into batches small enough for their convolution outputs to fit in the CPU cache."""
    return np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))


def _mean_max_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the mean and maximum activations over each text's chunks."""
    means = (
        np.add.reduceat(activations, offsets[:-1], dtype=float)
        / np.diff(offsets)[:, None]
    )
    return np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
