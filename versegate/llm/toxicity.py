"""Toxicity scoring with a classifier chain: one logistic regression model per category.

Each classifier takes a document's marker terms and the predicted probabilities of all earlier
categories as features. Training uses out-of-fold probabilities, so each classifier learns how
reliable they are on unseen text. Only marker selection is shared across folds. The last category
determines whether a document is toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, col, when, xxhash64

from versegate.llm.batches import apply_batch_udf, text_or_empty, with_batch_fields
from versegate.llm.fitting import (
    bounded_sample,
    load_model,
    minimise,
    save_model,
    sigmoid,
)
from versegate.llm.marker_terms import Markers, SparseRows
from versegate.sources.workspace import truncate_lineage, job_scratch

MAX_EXAMPLES = 30_000
FOLDS = 4
L2_PENALTY = 0.02
THRESHOLD = 0.5

_KMEANS_ITERATIONS = 10
_OUTPUT_SCHEMA = "category_scores map<string, double>, toxicity double, toxic boolean"


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain over the ordered ``categories``.

    ``links`` holds one weight vector per category: the marker coefficients, the coefficients for
    earlier categories' probabilities, and an intercept.
    """

    markers: Markers
    categories: Sequence[str]
    links: Sequence[np.ndarray]

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add ``category_scores``, ``toxicity`` (the last category's score) and a ``toxic`` flag.

        A text is toxic only if it scores strictly above the threshold. Null or empty text is scored
        as text with no markers. Duplicate rows get the same scores; empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            probabilities = self.probabilities(texts)
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.categories)
            names = pa.array([*self.categories] * len(texts), pa.string())
            category_scores = pa.MapArray.from_arrays(
                offsets, names, probabilities.ravel()
            )
            columns = [
                category_scores,
                probabilities[:, -1],
                probabilities[:, -1] > threshold,
            ]
            return pa.StructArray.from_arrays(
                columns, ["category_scores", "toxicity", "toxic"]
            )

        return with_batch_fields(
            docs, score_batch, text_or_empty(text_col), _OUTPUT_SCHEMA
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter out documents that ``score`` would flag as toxic, leaving the schema unchanged."""

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts)[:, -1])

        return docs.filter(
            apply_batch_udf(predict_toxicity, text_or_empty(text_col), "double")
            <= threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        features = SparseRows.of(self.markers.features(texts), self.markers.n_features)
        chain_probs = np.empty((len(texts), 0))
        for weights in self.links:
            chain_probs = np.column_stack(
                [chain_probs, sigmoid(_compute_margins(weights, features, chain_probs))]
            )
        return chain_probs

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing file."""
        markers = dict(
            zip(self.markers.terms.to_pylist(), self.markers.evidence.tolist())
        )
        save_model(path, type(self).__name__, **vars(self) | {"markers": markers})

    @classmethod
    def load(cls, path: str) -> "ClassifierChain":
        """Load a model written by ``save``."""
        saved = load_model(path, cls.__name__)
        terms = list(saved["markers"])
        evidence = list(saved["markers"].values())
        markers = Markers(pa.array(terms, pa.string()), np.array(evidence))
        return cls(markers, saved["categories"], [*map(np.array, saved["links"])])


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    n_kinds: int = 0,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a chain on at most ``max_examples`` rows of ``labels``, which has a column per category.

    For coarse labels, set ``n_kinds`` to cluster the last category's positive examples into that
    many subtypes by wording. The subtypes are prepended to the chain as ``kind_1``, ``kind_2`` and
    so on, which gives a rare type of abuse its own classifier.

    A label other than 0 or 1 excludes its row from that category's fit. Texts are deduplicated,
    keeping the maximum label. With no positive examples, the model flags nothing as toxic.
    """
    with job_scratch(docs.sparkSession, "toxicity"):
        examples = _sample_training_examples(
            docs, labels, categories, max_examples, id_col, text_col
        )
        examples = truncate_lineage(examples)
        markers = Markers.select(examples, len(categories))
        features_df = examples.select(
            xxhash64("text").alias("draw"),
            "labels",
            apply_batch_udf(markers.features, "text", Markers.FEATURES).alias(
                "features"
            ),
        )
        _, label_lists, feature_entries = map(
            pa.ChunkedArray.combine_chunks, features_df.toArrow().sort_by("draw")
        )
    features = SparseRows.of(feature_entries, markers.n_features)
    targets = (
        label_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    targets = np.column_stack(
        [_cluster_positive_examples(features, targets[:, -1], n_kinds), targets]
    )
    names = [*(f"kind_{index + 1}" for index in range(n_kinds)), *categories]
    return ClassifierChain(markers, names, fit_chain(features, targets))


def fit_chain(features: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
    """Fit one classifier per target column and return their weights. NaN marks a missing label."""
    folds = np.arange(len(targets)) % FOLDS
    chain_probs = np.empty((len(targets), 0))
    chain_weights = []
    for position, target in enumerate(targets.T, start=1):
        chain_weights.append(_fit_binary_classifier(features, chain_probs, target))
        if position < targets.shape[1]:
            oof_probs = np.empty(len(target))
            for fold in range(FOLDS):
                weights = _fit_binary_classifier(
                    features, chain_probs, np.where(folds == fold, np.nan, target)
                )
                oof_probs[folds == fold] = sigmoid(
                    _compute_margins(weights, features, chain_probs)
                )[folds == fold]
            chain_probs = np.column_stack([chain_probs, oof_probs])
    return chain_weights


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample distinct labelled texts, broadcasting the labels to avoid shuffling the corpus."""
    label_cols = [col(name).try_cast("double") for name in categories]
    binary_labels = array(*(when(label.isin(0, 1), label) for label in label_cols))
    labels_by_id = labels.select(col(id_col).alias("id"), binary_labels.alias("labels"))
    sample = bounded_sample(
        labels_by_id.filter(array_max("labels").isNotNull()), max_examples, "id"
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    max_labels = array(
        *(F.max(col("labels")[index]) for index in range(len(categories)))
    )
    return (
        texts.join(broadcast(sample), "id")
        .groupBy("text")
        .agg(max_labels.alias("labels"))
    )


def _compute_margins(
    weights: np.ndarray, features: SparseRows, chain_probs: np.ndarray
) -> np.ndarray:
    n_features = features.shape[1]
    return (
        features.times(weights[:n_features])
        + chain_probs @ weights[n_features:-1]
        + weights[-1]
    )


def _fit_binary_classifier(
    features: SparseRows, chain_probs: np.ndarray, target: np.ndarray
) -> np.ndarray:
    is_labelled = ~np.isnan(target)
    labels = np.nan_to_num(target)

    def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _compute_margins(weights, features, chain_probs)
        loss = (np.logaddexp(0, margins) - labels * margins) @ is_labelled
        residuals = (sigmoid(margins) - labels) * is_labelled
        gradient = np.hstack(
            [features.weighted_sum(residuals), residuals @ chain_probs, residuals.sum()]
        )
        return (
            loss + L2_PENALTY / 2 * weights @ weights,
            gradient + L2_PENALTY * weights,
        )

    return minimise(
        regularised_loss, np.zeros(features.shape[1] + chain_probs.shape[1] + 1)
    )


def _cluster_positive_examples(
    features: SparseRows, target: np.ndarray, n_kinds: int
) -> np.ndarray:
    """Cluster positive rows by spherical k-means on markers and return ``n_kinds`` target columns.

    Each cluster is seeded from the feature with the largest total weight among the rows that
    earlier clusters do not cover.
    """
    is_positive = target == 1
    if not (n_kinds and features.shape[1]):
        return np.outer(target, np.zeros(n_kinds))

    def compute_centroid_similarity(member_mask: np.ndarray) -> np.ndarray:
        centroid = features.weighted_sum(member_mask & is_positive)
        return features.times(centroid / (np.linalg.norm(centroid) or 1))

    similarities, is_uncovered = [], is_positive
    for _ in range(n_kinds):
        top_feature_mask = (
            np.arange(features.shape[1]) == features.weighted_sum(is_uncovered).argmax()
        )
        is_seed = is_uncovered & (features.times(top_feature_mask) > 0)
        similarities.append(compute_centroid_similarity(is_seed))
        mean_similarity = similarities[-1] @ is_seed / max(is_seed.sum(), 1)
        is_uncovered = is_uncovered & (similarities[-1] < mean_similarity / 10)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.argmax(similarities, axis=0)
        similarities = [
            compute_centroid_similarity(assignments == cluster)
            for cluster in range(n_kinds)
        ]
    return target[:, None] * (
        np.argmax(similarities, axis=0)[:, None] == np.arange(n_kinds)
    )
