"""A text classifier on averaged embeddings of hashed character n-grams (Joulin et al., "Bag of Tricks", 2016)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMBEDDING_STEP, _OUTPUT_STEP = 1.0, 0.05
_LOGIT_SCALE_GRID = np.geomspace(1 / 16, 4, 49)


class TrainingExample(NamedTuple):
    """A text's distinct subword hash buckets, their relative frequencies, and its class index."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


def hash_subwords(
    texts: Sequence[str], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket ids by subword length (rows) and character position (columns), and each text's column offsets.

    A subword is 1 to 4 characters of a lowercased run of letters with a boundary marker at each end. Bucket 0 means
    no subword.
    """
    padded = [f" {text.lower()} " for text in texts]
    offsets = np.r_[0, np.cumsum([len(text) for text in padded])]
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, 1).astype(np.uint64)
    num_chars = offsets[-1]

    bucket_ids = np.zeros((_MAX_SUBWORD_LENGTH, num_chars), np.int32)
    hashes = np.zeros(num_chars, np.uint64)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ code_points[shift : shift + num_chars]) * _HASH_MULTIPLIER
        if shift < 2:
            is_subword = is_letter[:num_chars] | is_letter[shift : shift + num_chars]
        else:
            is_subword &= is_letter[shift - 1 : shift - 1 + num_chars]
        bucket_ids[shift] = (
            ((hashes >> np.uint64(32)) * np.uint64(num_buckets - 1) >> np.uint64(32))
            + 1
        ) * is_subword
    return bucket_ids, offsets


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    examples: Sequence[TrainingExample],
    num_classes: int,
    num_buckets: int,
    dimensions: int,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights by stochastic gradient descent on cross-entropy, one example at a time.

    Each embedding has its own AdaGrad learning rate, so rare but informative subwords train as fast as common ones.
    Embeddings are zero-initialized and there is no bias term, so a text of unseen subwords gets a uniform prediction.
    """
    rng = np.random.default_rng(seed)
    output_weights = np.linalg.qr(rng.standard_normal((num_classes, num_classes)))[0][
        :dimensions
    ].astype(np.float32)
    embeddings = np.zeros((num_buckets, len(output_weights)), np.float32)
    squared_grad_sums = np.full(num_buckets, 1e-6, np.float32)
    for index in np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    ):
        bucket_ids, frequencies, label = examples[index]
        example_embeddings = embeddings.take(bucket_ids, axis=0)
        hidden = frequencies @ example_embeddings
        error = softmax(hidden @ output_weights)
        error[label] -= 1
        gradient = output_weights @ error
        output_weights -= _OUTPUT_STEP * np.outer(hidden, error)
        squared_grad_sums[bucket_ids] = updated_sums = squared_grad_sums[
            bucket_ids
        ] + frequencies * frequencies * (gradient @ gradient)
        embeddings[bucket_ids] = example_embeddings - np.outer(
            _EMBEDDING_STEP * frequencies / np.sqrt(updated_sums), gradient
        )
    return embeddings, output_weights


def calibrate(
    logits: np.ndarray, labels: np.ndarray, false_rejection_rate: float
) -> tuple[float, float]:
    """Return the maximum-likelihood logit scale (inverse temperature) and a confidence threshold for held-out examples.

    The fraction of correct predictions with a probability below the threshold is at most ``false_rejection_rate``.
    """
    is_correct = logits.argmax(axis=1) == labels
    if not is_correct.any():
        return 1.0, 0.0
    label_probs_by_scale = (
        softmax(scale * logits)[np.arange(len(labels)), labels]
        for scale in _LOGIT_SCALE_GRID
    )
    scale = _LOGIT_SCALE_GRID[
        np.argmax(
            [np.log(label_probs + 1e-12).sum() for label_probs in label_probs_by_scale]
        )
    ]
    confidences = softmax(scale * logits[is_correct]).max(axis=1)
    return float(scale), float(
        np.quantile(confidences, false_rejection_rate, method="lower")
    )
