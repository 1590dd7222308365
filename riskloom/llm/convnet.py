"""A convolutional text classifier (Kim 2014) over hashed words, implemented in NumPy.

Each word is hashed to two buckets, one for the full word and one for its stem, so the model
generalises to unseen forms of known words. A word's embedding is the sum of its bucket embeddings.
Convolutions of several widths are followed by max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import extract_normalised_words

_STEM_BYTES = 5
_LOOKUPS_PER_BLOCK = 1 << 20
_POSITIONS_PER_BLOCK = 8192
_WEIGHT_INIT_SCALE = 0.05
# Smooth each bucket's positive rate towards the prior with this many pseudo-observations.
_PRIOR_PSEUDOCOUNT = 4

# Adam's decay rates and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    texts_per_step: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.3
    # Minimum document frequency. Rarer buckets get no embedding, as they would only overfit.
    least_texts_per_bucket: int = 2
    seed: int = 42


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Hash each lowercased word to two 32-bit buckets packed in an int64. Nulls have no words."""
    words = extract_normalised_words(pc.utf8_lower(texts))
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    buckets = np.column_stack([words.hashes(), ~stems.hashes()]).astype(np.int32)
    offsets = pa.array(words.bounds, pa.int32())
    return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))


def _unpack_bucket_pairs(pairs: pa.Array) -> np.ndarray:
    return pairs.to_numpy().view(np.int32)


@dataclass
class ConvNet:
    """Network weights. Row 0 of `embeddings` is zero and is used for padding and unknown buckets."""

    buckets: np.ndarray
    embeddings: np.ndarray
    # Indexed by (window offset, filter, dimension); zero beyond a filter's width.
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each text encoded by `hash_words`."""
        indices, starts = self.laid_out(self.embedding_rows(texts))
        return self.decide(self.pool(indices, starts)[0])[1]

    def embedding_rows(self, texts: pa.ListArray) -> pa.ListArray:
        """Map each bucket to its row index in `embeddings`."""
        indices = _unpack_bucket_pairs(texts.values).copy()
        known_buckets = pa.array(self.buckets)
        for block in np.array_split(indices, len(indices) // _LOOKUPS_PER_BLOCK + 1):
            block[:] = pc.index_in(block, known_buckets).fill_null(-1).to_numpy() + 1
        return pa.ListArray.from_arrays(texts.offsets, indices.view(np.int64))

    def laid_out(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return one padded sequence of embedding index pairs, and each text's first window offset.

        Each text gets every window that overlaps it plus a padding-only window, so even an empty
        text has one.
        """
        padding = len(self.filters)
        word_counts = pc.list_value_length(texts).to_numpy()
        starts = np.concatenate([[0], np.cumsum(word_counts + padding)])
        indices = np.zeros(starts[-1] + padding, np.int64)
        shifts = np.repeat(padding * np.arange(1, len(word_counts) + 1), word_counts)
        indices[np.arange(len(shifts)) + shifts] = texts.flatten().to_numpy()
        return indices.view(np.int32).reshape(-1, 2), starts

    def pool(
        self, indices: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled response and its window position for each text and filter.

        The sequence is convolved in blocks to keep memory use low regardless of text length.
        """
        max_width, n_filters, _ = self.filters.shape
        pooled = np.full((len(starts) - 1, n_filters), -np.inf, self.filters.dtype)
        positions = np.zeros(pooled.shape, np.int64)
        filter_indices = np.arange(n_filters)
        for block_start in range(0, starts[-1], _POSITIONS_PER_BLOCK):
            block_end = min(block_start + _POSITIONS_PER_BLOCK, starts[-1])
            vectors = np.add(
                *self.embeddings.take(
                    indices[block_start : block_end + max_width].T, axis=0
                )
            ).T
            responses = self.filters[0] @ vectors[:, : block_end - block_start]
            for offset in range(1, max_width):
                responses += (
                    self.filters[offset]
                    @ vectors[:, offset : offset + block_end - block_start]
                )
            for text_idx in range(
                starts.searchsorted(block_start, "right") - 1,
                starts.searchsorted(block_end),
            ):
                text_start = max(starts[text_idx], block_start)
                text_responses = responses[
                    :, text_start - block_start : starts[text_idx + 1] - block_start
                ]
                max_offsets = text_responses.argmax(axis=1)
                maxima = text_responses[filter_indices, max_offsets]
                np.copyto(
                    positions[text_idx],
                    text_start + max_offsets,
                    where=maxima > pooled[text_idx],
                )
                np.maximum(pooled[text_idx], maxima, out=pooled[text_idx])
        return pooled, positions

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters' ReLU activations and the probability of label 1."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden.astype(np.float64) @ self.output + self.output_bias
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self, texts: pa.ListArray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss.

        Return the gradients of `dense_weights`, the embedding row indices to update, and the
        gradients of those rows.
        """
        indices, starts = self.laid_out(texts)
        pooled, positions = self.pool(indices, starts)
        hidden, probability = self.decide(pooled)
        logit_grads = (probability - labels) / len(labels)
        response_grads = np.outer(logit_grads, self.output) * (hidden > 0)
        # Max pooling routes the gradient to one window per text and filter.
        windows = indices[positions[:, :, None] + np.arange(len(self.filters))]
        filter_grads = np.einsum(
            "tf,tfpbd->pfd", response_grads, self.embeddings[windows]
        )
        embedding_grads = np.einsum(
            "tf,pfd,b->tfpbd", response_grads, self.filters, np.ones(2)
        )
        dense_grads = [
            filter_grads,
            response_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(),
        ]
        return dense_grads, windows[windows > 0], embedding_grads[windows > 0]

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]


def _compute_bucket_label_scores(
    texts: pa.ListArray, labels: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets in at least `least` texts and their smoothed lift in positive rate."""
    buckets_by_text = [np.unique(_unpack_bucket_pairs(text.values)) for text in texts]
    buckets, doc_freq = np.unique(np.concatenate(buckets_by_text), return_counts=True)
    positive_buckets = np.concatenate(
        [text_buckets for text_buckets, label in zip(buckets_by_text, labels) if label]
    )
    positive_counts = np.bincount(
        buckets.searchsorted(positive_buckets), minlength=len(buckets)
    )
    prior = labels.mean()
    lift = (positive_counts + _PRIOR_PSEUDOCOUNT * prior) / (
        doc_freq + _PRIOR_PSEUDOCOUNT
    ) - prior
    return buckets[doc_freq >= least], lift[doc_freq >= least]


def _width_mask(widths: Sequence[int], filters_per_width: int) -> np.ndarray:
    return (np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width))[
        :, :, None
    ]


def _init_network(
    texts: pa.ListArray, labels: np.ndarray, training: TrainingConfig
) -> ConvNet:
    """Initialise random weights, with bucket lift in one embedding dimension (Li et al. 2017).

    Only the windows selected by max pooling receive gradients. With fully random initialisation,
    they would rarely include the few discriminative words of a long text.
    """
    rng = np.random.default_rng(training.seed)
    buckets, lift = _compute_bucket_label_scores(
        texts, labels, training.least_texts_per_bucket
    )
    embeddings = rng.normal(
        0, _WEIGHT_INIT_SCALE, (len(buckets) + 1, training.dimensions)
    )
    embeddings[1:, 0], embeddings[0] = lift, 0
    mask = _width_mask(training.widths, training.filters_per_width)
    filters = rng.normal(0, _WEIGHT_INIT_SCALE, (*mask.shape[:2], training.dimensions))
    filters[:, :, 0] += 1 / mask.sum(axis=(0, 2))
    n_filters, prior = mask.shape[1], labels.mean()
    weights = (
        embeddings,
        filters * mask,
        np.zeros(n_filters),
        np.full(n_filters, 1 / n_filters),
        np.log([prior / (1 - prior)]),
    )
    return ConvNet(buckets, *(param.astype(np.float32) for param in weights))


def train(
    texts: pa.ListArray, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Fit a network to texts encoded by `hash_words`. The labels must include both classes.

    Embeddings use plain SGD to keep updates to rare words small; all other weights use Adam.
    """
    network = _init_network(texts, labels, training)
    indexed_texts = network.embedding_rows(texts)
    mask = _width_mask(training.widths, training.filters_per_width)
    rng = np.random.default_rng(training.seed)
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in network.dense_weights()
    ]
    for step in range(1, training.steps + 1):
        batch_indices = rng.choice(
            len(labels), min(training.texts_per_step, len(labels)), False
        )
        dense_grads, embedding_indices, embedding_grads = network.gradients(
            indexed_texts.take(batch_indices), labels[batch_indices]
        )
        np.subtract.at(
            network.embeddings,
            embedding_indices,
            training.embedding_rate * embedding_grads,
        )
        step_size = (
            training.rate * np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.dense_weights(), dense_grads, moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        network.filters *= mask
    return network
