"""Logistic regression on binary term-presence features, for interpretable term weights."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from versegate.models.classifiers import FAMILIES, TrainingSet, with_pseudo_rows
from versegate.operators.layout import cached
from versegate.operators.terms import (
    MIN_DOCUMENT_FREQUENCY,
    document_frequencies,
    with_terms,
)
from versegate.sources.tables import collect_bounded, create_summary_table

INTERCEPT = "(intercept)"
# Objective: mean logistic loss + L2_PENALTY / 2 * sum of squared weights.
L2_PENALTY = 0.01
# MLlib broadcasts all weights, and its optimiser keeps about 20 copies: 1.6 GB at this limit.
MAX_TERMS = 10_000_000

_LOGISTIC_FAMILY = FAMILIES["logistic_regression"].with_settings(
    regParam=L2_PENALTY,
    standardization=False,
    maxIter=2000,
    tol=1e-8,
    weightCol="weight",
)
_PSEUDO_ROW_VALUE = 1e9
# Keeps the intercept finite when the training set has only one class.
_MIN_CLASS_SHARE = 1e-6


def term_weights(
    train: DataFrame, stop_words: Sequence[str], min_df: int = MIN_DOCUMENT_FREQUENCY
) -> DataFrame:
    """Return ``term``, ``df`` and ``weight`` for each frequent term, plus an intercept row.

    Terms must occur in at least ``min_df`` songs, and are fitted jointly. Fails if more than
    ``MAX_TERMS`` qualify; increase ``min_df`` in that case.
    """
    frequent_terms = document_frequencies(train, stop_words).where(col("df") >= min_df)
    vocabulary = collect_bounded(
        frequent_terms, MAX_TERMS, f"terms in {min_df} songs"
    ).sort_by("term")
    songs = with_terms(train.select("text", "label"), stop_words)
    with cached(
        _build_presence_features(songs, vocabulary["term"].combine_chunks())
    ) as features_df:
        training_set = TrainingSet.of(features_df)
        weights, intercept = _fit(training_set, len(vocabulary))
    weights_df = train.sparkSession.createDataFrame(
        vocabulary.append_column("weight", [weights])
    )
    intercept_row = {"term": INTERCEPT, "df": training_set.n_rows, "weight": intercept}
    return weights_df.union(
        create_summary_table(
            train.sparkSession, [intercept_row], weights_df.schema.toDDL()
        )
    )


def _build_presence_features(songs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each song's ``label`` and sparse binary ``features`` marking the terms it contains."""
    broadcast_vocab = songs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([songs.schema["label"]]).add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids = (
                pc.index_in(batch["terms"].flatten(), broadcast_vocab.value)
                .fill_null(-1)
                .to_numpy()
            )
            lengths = batch["terms"].value_lengths().fill_null(0).to_numpy()
            indices_per_row = (
                np.unique(ids[ids >= 0])
                for ids in np.split(term_ids, lengths.cumsum())[:-1]
            )
            sparse_vectors = [
                (0, len(broadcast_vocab.value), indices, np.ones(len(indices)))
                for indices in indices_per_row
            ]
            yield pa.record_batch(
                [batch["label"], pa.array(sparse_vectors, arrow_schema[1].type)],
                arrow_schema,
            )

    return songs.mapInArrow(vectorise_batches, schema)


def _fit(training_set: TrainingSet, n_features: int) -> tuple[np.ndarray, float]:
    if n_features and training_set.has_both_classes:
        estimator = _LOGISTIC_FAMILY.estimator(**_LOGISTIC_FAMILY.settings)
        model = estimator.fit(_stabilise_feature_scaling(training_set, n_features))
        return model.coefficients.toArray(), model.intercept
    positive_rate = min(
        max(training_set.explicit_share, _MIN_CLASS_SHARE), 1 - _MIN_CLASS_SHARE
    )
    return np.zeros(n_features), math.log(positive_rate / (1 - positive_rate))


def _stabilise_feature_scaling(training_set: TrainingSet, n_features: int) -> DataFrame:
    """Add pseudo-rows so that MLlib's iteration count does not grow with the corpus.

    MLlib's optimiser divides each feature by its standard deviation, which inflates the penalty on
    rare terms, increasingly so in larger corpora. The pseudo-rows add four times the penalty to
    every variance, equalising the objective's curvature across weights. Their sample weight is
    small enough to change each gradient component by less than 1e-10.
    """
    sample_weight = 2 * L2_PENALTY * training_set.n_rows / _PSEUDO_ROW_VALUE**2
    return with_pseudo_rows(
        training_set.in_tasks(_LOGISTIC_FAMILY),
        n_features,
        _PSEUDO_ROW_VALUE,
        sample_weight,
    )
