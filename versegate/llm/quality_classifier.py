"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

High-quality documents have similar statistics, while low-quality ones vary widely. Fitting one
Gaussian per class captures this: a narrow distribution for label 1 inside a wide one for label 0.
A document's score is derived from the difference between its two log densities.
"""

import math
from dataclasses import astuple, dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from versegate.llm.batches import text_or_empty, with_batch_fields, with_row_fields
from versegate.llm.fitting import load_model, save_model, sigmoid
from versegate.llm.text_measures import TextMeasures

COVARIANCE_POOLING = 0.01
SHRINKAGE = 0.02

# Each feature is (numerator, denominator, prior ratio in typical prose).
RATIO_FEATURES = (
    ("n_words", "word_chars", 0.2),
    ("n_symbols", "word_chars", 0.0),
    ("n_punctuation", "word_chars", 0.03),
    ("n_capital_words", "n_words", 0.0),
    ("n_short_words", "n_words", 0.35),
    ("n_distinct_words", "n_words", 0.7),
    ("n_repeat_words", "n_words", 0.0),
    ("dup_line_bytes", "line_bytes", 0.0),
)
# Pseudocounts smooth each ratio towards its prior, so short texts do not produce extreme values.
_PRIOR_COUNTS = {"n_words": 10, "word_chars": 50, "line_bytes": 60}
_MIN_VARIANCE = 1e-4


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``statistics``: the arcsine-transformed ``RATIO_FEATURES`` of the full text.

    The transform stabilises variance across small and large ratios. Null or empty texts get the
    prior ratios.
    """

    def extract_features(text: str) -> tuple:
        measures = TextMeasures(text=text)
        ratios = (
            (measures[numer] + prior * _PRIOR_COUNTS[denom])
            / (measures[denom] + _PRIOR_COUNTS[denom])
            for numer, denom, prior in RATIO_FEATURES
        )
        return ([math.asin(math.sqrt(min(ratio, 1.0))) for ratio in ratios],)

    return with_row_fields(
        docs, extract_features, text_or_empty(text_col), "statistics array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Factorise the covariance once, so that scoring a batch is one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A QDA model of low-quality (label 0) and high-quality (label 1) documents."""

    bad: Gaussian
    good: Gaussian

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the ``score`` for label 1 and the ``predicted`` label, based on ``statistics``.

        A score equal to the threshold predicts 1. Duplicate rows get the same score.
        """

        def score_batch(statistics: pa.ListArray) -> pa.Array:
            features = (
                statistics.flatten()
                .to_numpy()
                .reshape(len(statistics), len(RATIO_FEATURES))
            )
            score = sigmoid(
                self.good.log_density(features) - self.bad.log_density(features)
            )
            predicted = (score >= threshold).astype(np.int32)
            return pa.StructArray.from_arrays(
                [score, predicted], ["score", "predicted"]
            )

        return with_batch_fields(
            docs, score_batch, col("statistics"), "score double, predicted int"
        )

    def save(self, path: str) -> None:
        """Write or overwrite the model file, storing the factors to avoid recomputing them on load."""
        save_model(path, type(self).__name__, classes=astuple(self))

    @classmethod
    def load(cls, path: str) -> "QuadraticDiscriminant":
        """Load a model written by ``save``."""
        classes = load_model(path, cls.__name__)["classes"]
        return cls(
            *(
                Gaussian(*map(np.array, arrays), log_weight)
                for *arrays, log_weight in classes
            )
        )


def train(
    examples: DataFrame,
    label_col: str,
    pooling: float = COVARIANCE_POOLING,
    shrinkage: float = SHRINKAGE,
) -> QuadraticDiscriminant:
    """Fit the model to all rows with ``statistics`` and a label of 0 or 1, in one aggregation.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of the overall covariance by ``shrinkage``. Rows with other or null labels are
    ignored. If a class has no rows, every score is the smoothed prior of label 1, which is 0.5 for
    empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1].")
    counts, means, covariances = _class_moments(examples, label_col)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        means[:], covariances[:] = means[counts.argmax()], covariances[counts.argmax()]
    pooled = np.tensordot(priors, covariances, 1)
    variances = pooled.diagonal() + priors.prod() * np.square(means[1] - means[0])
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + shrinkage * np.diag(variances + _MIN_VARIANCE)
    return QuadraticDiscriminant(*map(Gaussian.of, priors, means, shrunk))


def _class_moments(examples: DataFrame, label_col: str) -> tuple[np.ndarray, ...]:
    n_features = len(RATIO_FEATURES)
    feature_cols = [col("statistics")[i] for i in range(n_features)]
    covar_exprs = [
        covar_pop(*pair) for pair in combinations_with_replacement(feature_cols, 2)
    ]
    label = col(label_col).try_cast("int")
    moments = examples.filter(label.isin(0, 1)).groupBy(label)
    moments = moments.agg(
        F.count("*"), array(*map(avg, feature_cols)), array(*covar_exprs)
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.triu_indices(n_features)
    for class_id, count, mean, upper_triangle in moments.collect():
        counts[class_id], means[class_id] = count, mean
        covariances[class_id, rows, columns] = covariances[class_id, columns, rows] = (
            upper_triangle
        )
    return counts, means, covariances
