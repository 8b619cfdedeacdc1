"""A calibrated logistic regression on hashed word and character n-grams."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punchcard.llm.arrays import (
    counts_to_offsets,
    get_bytes_and_offsets,
    row_sums,
    run_start_mask,
)
from punchcard.llm.words import HashedWords

# Each family is a (token type, n-gram size) pair. A shape encodes a word's length and whether it
# repeats the previous word; unlike the words themselves, shapes generalise to unseen vocabulary.
NGRAM_FAMILIES = (
    ("words", 1),
    ("words", 2),
    ("shapes", 2),
    ("characters", 2),
    ("characters", 3),
)
FAMILY_BITS = 14

_FOLDS = 4
_EPOCHS = 6
_LEARNING_RATE = 0.3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A row-major sparse matrix; ``counts`` is each row's number of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.counts)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one weight per hashed n-gram, pre-scaled for calibrated scores."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: HashedWords) -> np.ndarray:
        """Predict the probability that each text would be labelled as good."""
        margins = sum(
            family.dot(self.weights) for family in extract_ngram_features(texts, words)
        )
        return _sigmoid(self.bias + margins)


def extract_ngram_features(texts: pa.Array, words: HashedWords) -> list[SparseFeatures]:
    """Return one matrix of hashed n-gram features per family, computed over each full text.

    Values are square roots of relative frequencies, so vectors have unit L2 norm regardless of
    text length.
    """
    is_repeat = ~run_start_mask(words.hashes)
    is_repeat[counts_to_offsets(words.counts)[:-1][words.counts > 0]] = False
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    tokens = {
        "words": (words.hashes.astype(np.uint32), words.counts),
        "shapes": (
            np.where(is_repeat, 0, words.lengths.clip(max=16)).astype(np.uint32),
            words.counts,
        ),
        "characters": (code_points, pc.utf8_length(texts).to_numpy()),
    }
    return [
        _hash_ngram_family(*tokens[token_type], n, index)
        for index, (token_type, n) in enumerate(NGRAM_FAMILIES)
    ]


def fit(features: SparseFeatures, labels: np.ndarray) -> QualityModel:
    """Train one model per fold, average them, and calibrate on the out-of-fold predictions.

    If either class is missing, skip training and return a model that always predicts 1.
    """
    n_features = len(NGRAM_FAMILIES) << FAMILY_BITS
    if labels.all() or not labels.any():
        return QualityModel(np.zeros(n_features), np.inf)
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    weights = np.zeros(n_features)
    bias = 0.0
    held_out_margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        fold_weights, fold_bias = _fit_sgd(
            features, labels, np.flatnonzero(folds != fold)
        )
        held_out_margins[folds == fold] = (features.dot(fold_weights) + fold_bias)[
            folds == fold
        ]
        weights += fold_weights / _FOLDS
        bias += fold_bias / _FOLDS
    slope, intercept = _fit_platt_scaling(held_out_margins, labels)
    return QualityModel(slope * weights, float(slope * bias + intercept))


def _hash_ngram_family(
    tokens: np.ndarray, counts: np.ndarray, n: int, family_index: int
) -> SparseFeatures:
    hashes = np.zeros(len(tokens), np.uint32)
    for offset in range(min(n, len(tokens))):
        hashes[: len(tokens) - offset] += tokens[offset:]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
    key_type = np.min_scalar_type((len(counts) + 1) << FAMILY_BITS | 1 << 31)
    row_keys = np.arange(len(counts) + 1, dtype=key_type) << FAMILY_BITS
    keys = np.repeat(row_keys[:-1], counts) | (hashes >> np.uint32(32 - FAMILY_BITS))
    # N-grams that cross a text boundary get a sentinel key, which sorts last and is then dropped.
    for tail_length in range(1, n):
        keys[(counts_to_offsets(counts)[1:] - tail_length)[counts >= tail_length]] = (
            row_keys[-1]
        )
    keys.sort()
    keys = keys[: np.searchsorted(keys, row_keys[-1])]

    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    occurrences = np.diff(run_starts, append=len(keys))
    nnz_per_row = np.diff(np.searchsorted(unique_keys, row_keys))
    frequencies = occurrences / np.repeat(counts - n + 1, nnz_per_row)
    columns = (unique_keys % (1 << FAMILY_BITS)).astype(np.int32) + (
        family_index << FAMILY_BITS
    )
    return SparseFeatures(columns, np.sqrt(frequencies, dtype=np.float32), nnz_per_row)


def _fit_sgd(
    features: SparseFeatures, labels: np.ndarray, train_rows: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss by stochastic gradient descent with a decaying learning rate."""
    weights = np.zeros(len(NGRAM_FAMILIES) << FAMILY_BITS, np.float32)
    bias = 0.0
    offsets = counts_to_offsets(features.counts)
    shuffle = np.random.default_rng(0).permutation
    for epoch in range(_EPOCHS):
        for row in shuffle(train_rows):
            columns = features.columns[offsets[row] : offsets[row + 1]].astype(np.intp)
            values = features.values[offsets[row] : offsets[row + 1]]
            active_weights = weights[columns]
            error = float(labels[row] - _sigmoid(bias + active_weights @ values))
            step = error * _LEARNING_RATE * (_EPOCHS - epoch)
            weights[columns] = active_weights + step * values
            bias += step / len(NGRAM_FAMILIES)
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept against Laplace-smoothed labels."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design @ coefficients)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - predicted))
    return coefficients


def _sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2
