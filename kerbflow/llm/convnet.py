"""A convolutional text classifier (Kim, 2014) on hashed word embeddings."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.batches import iter_text_batches
from kerbflow.llm.training import Adam, TrainingSample, sigmoid
from kerbflow.llm.words import WordSpans

_HASH_BITS = 28
_STEM_LENGTH = 5
_MIN_OCCURRENCES = 2
_BLOCK_WORDS = 8192
_BATCH_SIZE = 32
_MIN_STEPS = 300
_INITIAL_NOISE = 0.01
# Divided by the number of texts. On small samples, neutral word embeddings would otherwise overfit,
# and their drift would accumulate into false positives on very long texts.
_DAMPING = 4.0
# Prior for embedding initialization: one word in 2,000 multiplies the odds of label 1 by 50.
_MARKER_SHARE, _MARKER_ODDS = 1 / 2000, 50


@dataclass
class ConvNet:
    """Text CNN with multiple filter widths, global max pooling and a logistic output layer.

    A word's vector is the sum of the embeddings of its word and stem hash buckets. Only ``buckets``
    with learned embeddings are stored; all others, and padding, map to the zero vector in row 0.
    Narrower filters are right-padded with zeros to the maximum width.
    """

    buckets: pa.Array
    embeddings: np.ndarray  # shape: (rows, dimensions)
    filters: np.ndarray  # shape: (filters, max width, dimensions)
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        max_windows = np.stack(
            [self.peaks(token_ids) for token_ids in self.rows(*_hash_words(texts))]
        )
        return self.forward(max_windows)[-1]

    def rows(self, buckets: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each text's (word, stem) embedding indices, padded so that every filter fits."""
        bucket_indices = (
            pc.index_in(buckets.ravel(), self.buckets).fill_null(-1).to_numpy()
        )
        token_ids = bucket_indices.reshape(-1, 2) + 1
        padding = np.zeros((self.filters.shape[1], 2), token_ids.dtype)
        return [
            np.concatenate([token_ids[start:end], padding])
            for start, end in pairwise(offsets)
        ]

    def peaks(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the window of ``token_ids`` with the highest activation per filter (max pooling)."""
        num_filters, width, _ = self.filters.shape
        running_max = np.full(num_filters, -np.inf)
        max_positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(token_ids) - width + 1, _BLOCK_WORDS):
            word_ids, stem_ids = token_ids[start : start + _BLOCK_WORDS + width - 1].T
            vectors = self.embeddings.take(word_ids, axis=0) + self.embeddings.take(
                stem_ids, axis=0
            )
            num_windows = len(vectors) - width + 1
            windows = np.hstack(
                [vectors[offset : offset + num_windows] for offset in range(width)]
            )
            activations = self.filters.reshape(num_filters, -1) @ windows.T
            block_argmax = activations.argmax(axis=1)
            block_max = activations[np.arange(num_filters), block_argmax]
            max_positions = np.where(
                block_max > running_max, start + block_argmax, max_positions
            )
            running_max = np.maximum(block_max, running_max)
        return token_ids[max_positions[:, None] + np.arange(width)]

    def forward(
        self, max_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word vectors, pooled activations and probabilities for a batch of :meth:`peaks`."""
        vectors = (
            self.embeddings[max_windows[..., 0]] + self.embeddings[max_windows[..., 1]]
        )
        pooled = np.maximum(
            np.einsum("tfpd,fpd->tf", vectors, self.filters) + self.filter_bias, 0
        )
        return (
            vectors,
            pooled,
            sigmoid((pooled * self.output).sum(axis=1) + self.output_bias),
        )


def train(
    sample: TrainingSample,
    widths: tuple[int, ...],
    dimensions: int,
    epochs: int,
    seed: int,
) -> ConvNet:
    """Fit all layers to binary labels by backpropagation, with ``dimensions`` filters per width."""
    rng = np.random.default_rng(seed)
    hashed_batches = [_hash_words(texts) for texts in iter_text_batches(sample.texts)]
    net = _initialize_net(
        *_compute_bucket_log_odds(hashed_batches, sample.labels),
        widths,
        dimensions,
        rng
    )
    encoded_texts = []
    while hashed_batches:
        encoded_texts += net.rows(*hashed_batches.pop(0))
    if not encoded_texts:
        return net
    filter_mask = net.filters != 0
    embedding_opt = Adam(net.embeddings, 0.01, _DAMPING / len(encoded_texts))
    filter_opt = Adam(net.filters, 0.002)
    filter_bias_opt = Adam(net.filter_bias, 0.002)
    output_opt = Adam(net.output, 0.01)
    output_bias_opt = Adam(net.output_bias, 0.02)
    for _ in range(max(_MIN_STEPS, epochs * len(encoded_texts) // _BATCH_SIZE)):
        batch = rng.choice(
            len(encoded_texts), min(_BATCH_SIZE, len(encoded_texts)), replace=False
        )
        max_windows = np.stack([net.peaks(encoded_texts[index]) for index in batch])
        vectors, pooled, probabilities = net.forward(max_windows)

        grad_logits = (
            (probabilities - sample.labels[batch]) * sample.weights[batch] / len(batch)
        )
        grad_conv = (grad_logits[:, None] * net.output * (pooled > 0)).astype(
            np.float32
        )
        grad_vectors = grad_conv[:, :, None, None] * net.filters
        token_ids, inverse_indices = np.unique(max_windows, return_inverse=True)
        grad_embeddings = np.stack(
            [
                np.bincount(
                    inverse_indices.ravel(), grad_vectors[..., dimension].repeat(2)
                )
                for dimension in range(dimensions)
            ],
            axis=1,
        )
        embedding_opt.step(grad_embeddings[token_ids > 0], token_ids[token_ids > 0])
        filter_opt.step(np.einsum("tf,tfpd->fpd", grad_conv, vectors) * filter_mask)
        filter_bias_opt.step(grad_conv.sum(axis=0))
        output_opt.step(grad_logits @ pooled)
        output_bias_opt.step(grad_logits.sum())
    return _prune_embeddings(net)


def _prune_embeddings(net: ConvNet) -> ConvNet:
    """Drop buckets whose embeddings are still within initialization noise (the vast majority)."""
    learned_ids = np.flatnonzero(
        np.abs(net.embeddings).max(axis=1) > 3.5 * _INITIAL_NOISE
    )
    embeddings = net.embeddings[np.append(0, learned_ids)]
    return replace(
        net, buckets=net.buckets.take(learned_ids - 1), embeddings=embeddings
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the (word, stem) hash buckets of every word, and each text's word offset."""
    words = WordSpans([text.lower().replace("ß", "ss") for text in texts], "LMN")
    hashes = np.stack([words.hashes(), words.hashes(_STEM_LENGTH)], axis=1)
    return (hashes >> (64 - _HASH_BITS)).astype(np.int32), words.offsets


def _compute_bucket_log_odds(
    hashed_batches: list, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that meet the minimum count and the log odds that each indicates label 1.

    Within a text, a bucket is counted once per distinct word that maps to it.
    """
    text_buckets = [
        np.unique(pairs[start:end].view(np.int64)).view(np.int32)
        for pairs, offsets in hashed_batches
        for start, end in pairwise(offsets)
    ]
    empty = np.zeros(0, np.int32)
    positive_buckets = np.sort(
        np.concatenate([empty, *(text_buckets[i] for i in np.flatnonzero(labels))])
    )
    buckets, counts = np.unique(
        np.concatenate([empty, *text_buckets]), return_counts=True
    )
    base_rate = (len(positive_buckets) + 1) / (counts.sum() + 2)
    buckets, counts = (
        values[counts >= _MIN_OCCURRENCES] for values in (buckets, counts)
    )
    positive_counts = positive_buckets.searchsorted(
        buckets, "right"
    ) - positive_buckets.searchsorted(buckets)
    log_likelihood_ratio = positive_counts * np.log(_MARKER_ODDS) - counts * np.log1p(
        base_rate * (_MARKER_ODDS - 1)
    )
    return buckets, log_likelihood_ratio + np.log(_MARKER_SHARE)


def _initialize_net(
    buckets: np.ndarray,
    log_odds: np.ndarray,
    widths: tuple[int, ...],
    dimensions: int,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize each predictive bucket to activate one dimension, read by one filter per width.

    Max pooling propagates gradients to only one window per filter. With purely random
    initialization, a rare word in a long text would almost never be in that window.
    """
    embeddings = _INITIAL_NOISE * rng.standard_normal(
        (len(buckets) + 1, dimensions), np.float32
    )
    ranked_indices = np.argsort(-log_odds, kind="stable")
    assigned_dims = np.arange(len(buckets)) % dimensions
    embeddings[ranked_indices + 1, assigned_dims] += sigmoid(log_odds[ranked_indices])
    embeddings[0] = 0
    filter_widths = np.repeat(widths, dimensions)
    filters = rng.normal(0, 0.05, (len(filter_widths), max(widths), dimensions))
    filters[:, 0] += np.tile(np.eye(dimensions), (len(widths), 1))
    filters[np.arange(max(widths)) >= filter_widths[:, None]] = 0
    return ConvNet(
        pa.array(buckets),
        embeddings,
        filters.astype(np.float32),
        filter_bias=np.full(len(filter_widths), -0.1),
        output=np.full(len(filter_widths), 2.5 / len(widths)),
        output_bias=np.full(1, -4.0),
    )
