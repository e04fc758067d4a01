"""Document quality scoring with a support vector machine on naive Bayes features (NBSVM).

The method is that of Wang and Manning, "Baselines and Bigrams" (2012): each n-gram indicator is
scaled by its log-count ratio between the classes, and a linear hinge-loss model is fitted on the
result by dual coordinate descent (Hsieh et al., 2008). N-grams are taken over words and over word
*shapes*, so that all-caps text, symbols and repetition are detected in out-of-vocabulary words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadledger.llm.batches import (
    Words,
    combine,
    map_texts,
    sorted_distinct,
    iter_text_slices,
    utf8_bytes,
)
from roadledger.llm.fitting import SampleLimit, sigmoid, sample_training_data

FEATURE_BITS = 20
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3, 5)
_FEATURES = 1 << FEATURE_BITS
_CALIBRATION_FOLDS = 3


class QualityModel(NamedTuple):
    """NBSVM parameters: a log-count ratio and a weight per hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, text_indices: np.ndarray, features: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return the margin of each text, after L2-normalising its scaled indicators."""
        values = self.ratios[features]
        dot_products = np.bincount(
            text_indices, values * self.weights[features], num_texts
        )
        norms = np.sqrt(np.bincount(text_indices, values * values, num_texts))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(sigmoid(self.margins(*ngram_indicators(texts), len(texts))))


def fit_quality_model(
    examples: DataFrame, limit: SampleLimit = SampleLimit(), cost: float = 4.0
) -> QualityModel:
    """Fit on a sample of ``text`` and ``label`` (1 for good, 0 for bad), capped by ``limit``.

    ``cost`` trades off hinge loss against L2 regularisation. Margins are calibrated to log odds by
    Platt scaling, fitted on cross-validated margins. Other labels are ignored. With a single class,
    every text scores approximately that label; with no examples, 0.5.
    """
    sample = sample_training_data(examples.filter("label IN (0, 1)"), limit).toArrow()
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy() == 1
    if labels.all() or not labels.any():
        zeros = np.zeros(_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )

    rows = np.empty(len(texts), object)
    for batch in iter_text_slices(texts):
        text_indices, features = ngram_indicators(texts[batch])
        splits = np.searchsorted(text_indices, np.arange(1, batch.stop - batch.start))
        for i, row in enumerate(
            np.split(features.astype(np.int32), splits), batch.start
        ):
            rows[i] = row

    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for held_out in (folds == fold for fold in np.unique(folds)):
        model = _fit_nbsvm(rows[~held_out], labels[~held_out], cost)
        margins[held_out] = [
            model.margins(np.zeros_like(row), row, 1)[0] for row in rows[held_out]
        ]
    slope, intercept = _fit_platt_scaling(margins, labels, sample["weight"].to_numpy())
    ratios, weights, bias = _fit_nbsvm(rows, labels, cost)
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1. Texts with no known n-grams are scored by the bias alone."""
    return docs.withColumn("score", map_texts(model.scores, "double"))


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two arrays."""
    words = Words.of(texts)
    text_keys = words.owners.astype(np.uint64) << np.uint64(FEATURE_BITS)
    pair_arrays = []
    for tokens, orders in (
        (words.hashes(), WORD_ORDERS),
        (_shapes(words), SHAPE_ORDERS),
    ):
        for order in orders:
            count = max(len(tokens) - order + 1, 0)
            ngrams = combine(
                order, *(tokens[offset : offset + count] for offset in range(order))
            )
            pairs = text_keys[:count] | ngrams >> np.uint64(64 - FEATURE_BITS)
            pair_arrays.append(pairs[text_keys[:count] == text_keys[order - 1 :]])
    pairs = sorted_distinct(np.concatenate(pair_arrays)).view(np.int64)
    return pairs >> FEATURE_BITS, pairs & _FEATURES - 1


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss``.

    Each row is a sparse vector of distinct feature indices and their values; ``signs`` are +1 or
    -1. Each step solves exactly for one row's dual variable. Stops early once no projected gradient
    exceeds ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            (columns, values), sign = rows[i], signs[i]
            gradient = sign * (weights.take(columns) @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if delta := sign * (new_dual - duals[i]):
                weights[columns] += delta * values
                bias, duals[i] = bias + delta, new_dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _shapes(words: Words) -> np.ndarray:
    """Encode each word's case, trailing punctuation and whether it repeats the previous word."""
    vocabulary = words.vocabulary
    data, bounds = utf8_bytes(vocabulary)
    ends_in_punct = ~np.array(
        pc.utf8_is_alnum(pc.utf8_slice_codeunits(vocabulary, -1)), bool
    )
    shapes = ends_in_punct * np.append(data, 0)[bounds[1:] - 1]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + np.array(predicate(vocabulary), bool)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return 2 * shapes[words.codes] + is_repeat


def _fit_nbsvm(rows: np.ndarray, labels: np.ndarray, cost: float) -> QualityModel:
    counts = np.ones((2, _FEATURES), np.float32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    seen = counts.sum(axis=0) > 2
    frequencies = counts / np.maximum(counts[:, seen].sum(axis=1, keepdims=True), 1)
    ratios = np.log(frequencies[1] / frequencies[0]) * seen
    scaled = [(row, ratios[row] / (np.linalg.norm(ratios[row]) or 1)) for row in rows]
    weights, bias = dual_coordinate_descent(
        scaled, np.where(labels, 1, -1), _FEATURES, cost
    )
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    weights = weights / weights.mean()
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(coefficients @ inputs)
        hessian = (inputs * weights * probs * (1 - probs)) @ inputs.T + 0.1 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (weights * (probs - targets)))
    return coefficients
