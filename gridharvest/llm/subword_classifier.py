"""A fastText-style classifier that averages hashed subword embeddings and applies a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridharvest.llm.subwords import hash_subwords

# The embedding row shared by all buckets not seen in training. It is always zero.
_UNSEEN = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Model and SGD hyperparameters. Both learning rates decay linearly to zero."""

    longest_subword: int = 4
    bucket_bits: int = 20
    dimensions: int = 16
    epochs: int = 2
    # Minimum number of SGD steps. Small training sets run extra epochs to reach it.
    least_steps: int = 600
    batch_size: int = 32
    embedding_rate: float = 12.0
    output_rate: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class ClassifierOutput:
    """Per-text class logits, subword count (`sizes`) and fraction of subwords not seen in training (`novelty`)."""

    logits: np.ndarray
    sizes: np.ndarray
    novelty: np.ndarray


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. Uses at most 4 * (`dimensions` + 1) bytes per bucket, regardless of training set size."""

    training: TrainingConfig
    row_of_bucket: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def weigh(self, texts: pa.Array) -> ClassifierOutput:
        """Score each text in a binary array from its mean subword embedding. Memory is independent of text length."""
        sums = np.zeros((len(texts), self.training.dimensions))
        sizes, n_unseen = np.zeros((2, len(texts)), np.int64)
        for text_indices, offsets, buckets in _buckets(texts, self.training):
            rows = self.row_of_bucket.take(buckets)
            vectors = self.embeddings.take(rows, axis=0)
            sums[text_indices] += [
                np.einsum("ij->j", chunk) for chunk in np.split(vectors, offsets[1:-1])
            ]
            n_unseen[text_indices] += np.add.reduceat(
                rows == _UNSEEN, offsets[:-1], dtype=np.int64
            )
            sizes[text_indices] += np.diff(offsets)
        divisors = np.maximum(sizes, 1)
        return ClassifierOutput(
            sums / divisors[:, None] @ self.weights + self.bias,
            sizes,
            n_unseen / divisors,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> SubwordClassifier:
    """Train a classifier on short texts by minimising cross-entropy with mini-batch SGD."""
    examples = [np.zeros(0, np.int32)] * len(texts)
    seen = np.zeros(1 << config.bucket_bits, bool)
    for text_indices, offsets, buckets in _buckets(texts, config):
        seen[buckets] = True
        for i, text_buckets in zip(text_indices, np.split(buckets, offsets[1:-1])):
            examples[i] = np.concatenate([examples[i], text_buckets])

    rng = np.random.default_rng(config.seed)
    model = SubwordClassifier(
        config,
        row_of_bucket=np.where(seen, np.cumsum(seen), _UNSEEN).astype(np.int32),
        embeddings=np.zeros((seen.sum() + 1, config.dimensions), np.float32),
        weights=rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, n_classes)
        ).astype(np.float32),
        bias=np.zeros(n_classes, np.float32),
    )
    if examples:
        steps = max(
            config.epochs * len(examples) // config.batch_size, config.least_steps
        )
        epochs = -(-steps * config.batch_size // len(examples))
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for step, batch in enumerate(
            order[: steps * config.batch_size].reshape(steps, -1)
        ):
            _sgd_step(
                model, [examples[i] for i in batch], labels[batch], 1 - step / steps
            )
    return model


def _sgd_step(
    model: SubwordClassifier,
    examples: list[np.ndarray],
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    sizes = np.array([*map(len, examples)])
    rows, columns = np.unique(
        model.row_of_bucket.take(np.concatenate(examples)), return_inverse=True
    )
    flat_indices = np.repeat(np.arange(len(examples)) * len(rows), sizes) + columns
    # Mean-pooling matrix: the weight of each embedding in each example's average.
    pooling = np.zeros((len(examples), len(rows)), np.float32)
    np.add.at(
        pooling.reshape(-1),
        flat_indices,
        1 / np.repeat(sizes, sizes).astype(np.float32),
    )

    mean_embeddings = pooling @ model.embeddings[rows]
    grad_logits = softmax(mean_embeddings @ model.weights + model.bias)
    grad_logits[np.arange(len(examples)), labels] -= 1
    model.embeddings[rows] -= (
        lr_scale
        * model.training.embedding_rate
        * (pooling.T @ (grad_logits @ model.weights.T))
    )
    model.weights[:] -= (
        lr_scale * model.training.output_rate * (mean_embeddings.T @ grad_logits)
    )
    model.bias[:] -= lr_scale * model.training.output_rate * grad_logits.sum(axis=0)


def _buckets(texts: pa.Array, config: TrainingConfig):
    return hash_subwords(texts, config.longest_subword, config.bucket_bits)
