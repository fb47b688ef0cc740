"""A lightweight multi-label document classifier.

Each binary label has a logistic regression over the text's shape features and its positive and negative cue words,
using both the top few cue strengths and their sum. A word's strength is based on the lower confidence bound of the
label's rate among labelled texts containing it. A single predictive word therefore contributes regardless of text
length, while rare words carry little weight.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from wordspan.llm.batches import map_rows, map_texts
from wordspan.llm.text_features import SHAPE_FEATURES, describe
from wordspan.scaling.workspace import stage

_TOP_CUES_PER_CLASS = 3
_CUE_Z_SCORE = 3.0
_NUM_FEATURES = 1 + len(SHAPE_FEATURES) + 2 * (_TOP_CUES_PER_CLASS + 1)
_L2_PENALTY = 0.01
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model with a training-set base rate and regression weights for each label.

    ``cues`` holds the sorted word hash buckets that are predictive of any label. ``strengths`` has one row per
    cue, with a positive and a negative column for each label in turn. Both are bounded by the number of buckets.
    """

    base_rates: Sequence[float]
    weights: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_words`` and ``log_odds``, an array with one value per label."""
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            (self.weights, self.cues, self.strengths)
        )

        def predict_log_odds(text: bytes) -> tuple:
            weights, cues, strengths = broadcast_model.value
            shape_features, words = describe(text)
            features = _build_features(
                shape_features, len(words), strengths[_find_cue_indices(cues, words)]
            )
            return len(words) > 0, (features * weights).sum(axis=1)

        return map_texts(
            texts, predict_log_odds, "has_words boolean, log_odds array<double>"
        )


def fit_classifier(
    examples: DataFrame, labels: Sequence[str], max_examples: int = 100_000
) -> TextClassifier:
    """Fit a classifier on ``text`` and the ``labels`` columns, whose values are 1, 0 or null for unknown.

    Word counts use all rows. The regressions are fitted on a hash-based sample of at most ``max_examples`` rows,
    whose small feature vectors are collected to the driver. Rows with the same text and labels are deduplicated.
    A label without examples of both classes gets an intercept-only model that predicts its smoothed base rate.
    """
    label_array = array(*(col(label).cast("boolean") for label in labels))
    keyed = examples.select(
        xxhash64("text", label_array.cast("string")).alias("key"),
        label_array.alias("answers"),
        "text",
    )
    text_features = stage(
        map_texts(
            keyed, describe, "shape array<double>, words array<int>"
        ).dropDuplicates(["key"])
    )

    count_exprs = [
        count_if(col("answers")[i] == value)
        for i in range(len(labels))
        for value in (True, False)
    ]
    example_count, *class_counts = text_features.agg(count("*"), *count_exprs).first()
    totals = np.reshape(class_counts, (-1, 2))
    priors = ((totals + 1) / (totals.sum(axis=1, keepdims=True) + 2)).ravel()
    word_counts = (
        text_features.select("answers", explode("words").alias("word"))
        .groupBy("word")
        .agg(array(*count_exprs))
    )
    cues, counts = _collect_cue_counts(word_counts.toDF("word", "counts"), priors)
    broadcast_cues = examples.sparkSession.sparkContext.broadcast((cues, counts))

    def compute_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Compute leave-one-out features, subtracting each example's own labels from the counts to avoid leakage."""
        all_cues, all_counts = broadcast_cues.value
        for key, label_values, shape_features, words in rows:
            own_counts = [
                label is value for label in label_values for value in (True, False)
            ]
            other_counts = (
                all_counts[_find_cue_indices(all_cues, np.array(words, np.int32))]
                - own_counts
            )
            features = _build_features(
                np.array(shape_features),
                len(words),
                _compute_cue_strengths(other_counts, priors),
            )
            yield key, [
                math.nan if label is None else float(label) for label in label_values
            ], features.ravel()

    sampled = text_features.filter(
        pmod("key", lit(max(example_count, 1))) < max_examples
    )
    featurized = map_rows(
        sampled,
        compute_features,
        "key long, answers array<double>, features array<double>",
    )
    sample = featurized.toArrow().sort_by("key")[:max_examples]
    targets = _to_ndarray(sample["answers"], len(labels))
    inputs = _to_ndarray(sample["features"], len(labels), _NUM_FEATURES)
    base_rates = priors[::2].tolist()
    weights = [
        _fit_logistic_regression(inputs[:, i], targets[:, i], base_rates[i])
        for i in range(len(labels))
    ]
    return TextClassifier(
        base_rates, np.array(weights), cues, _compute_cue_strengths(counts, priors)
    )


def _collect_cue_counts(
    word_counts: DataFrame, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the words with nonzero strength after discounting one counterexample, and their per-class counts."""
    counts = col("counts").cast("array<double>")
    cue_conditions = [
        _wilson_lower_bound(
            counts[class_index], greatest(counts[class_index ^ 1] - 1, lit(0.0))
        )
        > prior
        for class_index, prior in enumerate(priors.tolist())
    ]
    table = word_counts.filter(reduce(or_, cue_conditions)).toArrow().sort_by("word")
    return table["word"].to_numpy(), _to_ndarray(table["counts"], len(priors))


def _find_cue_indices(cues: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices in ``cues`` of the words that are cues. Both arrays must be sorted."""
    indices = np.searchsorted(cues, words)
    indices = indices[indices < len(cues)]
    return indices[cues[indices] == words[: len(indices)]]


def _compute_cue_strengths(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    opposite_counts = counts[:, np.arange(len(priors)) ^ 1]
    return np.maximum(_wilson_lower_bound(counts, opposite_counts) - priors, 0) / (
        1 - priors
    )


def _wilson_lower_bound(
    successes: np.ndarray | Column, failures: np.ndarray | Column
) -> np.ndarray | Column:
    z = _CUE_Z_SCORE
    trials = successes + failures + 1e-9
    return (
        successes + z * z / 2 - z * (successes * failures / trials + z * z / 4) ** 0.5
    ) / (trials + z * z)


def _build_features(
    shape_features: np.ndarray, word_count: int, strengths: np.ndarray
) -> np.ndarray:
    """Build one row per label: the intercept, shape features, and each class's top cue strengths and normalized sum."""
    cue_features = np.zeros((strengths.shape[1], _TOP_CUES_PER_CLASS + 1))
    top_strengths = np.sort(strengths, axis=0)[: -_TOP_CUES_PER_CLASS - 1 : -1]
    cue_features[:, : len(top_strengths)] = top_strengths.T
    cue_features[:, -1] = strengths.sum(axis=0) / math.sqrt(word_count + 1)
    features = np.ones((len(cue_features) // 2, _NUM_FEATURES))
    features[:, 1 : 1 + len(shape_features)] = shape_features
    features[:, 1 + len(shape_features) :] = cue_features.reshape(len(features), -1)
    return features


def _to_ndarray(list_column: pa.ChunkedArray, *shape: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, *shape)


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method with step halving. The first input column is the intercept."""
    inputs, targets = inputs[~np.isnan(targets)], targets[~np.isnan(targets)]
    weights = np.append(
        math.log(base_rate / (1 - base_rate)), np.zeros(_NUM_FEATURES - 1)
    )
    if not 0 < targets.sum() < len(targets):
        return weights

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (inputs @ candidate)).sum()
            + _L2_PENALTY * candidate @ candidate / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(inputs @ weights)))
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _L2_PENALTY * np.eye(
            _NUM_FEATURES
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
