"""Jobs that train a model, evaluate it on the test table, and save the model and its metrics.

Each job overwrites ``predictions``, ``model`` and ``metrics`` under its output directory.
``settings`` overrides the classifier's MLlib parameters, for example ``{"maxIter": 20}``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from versegate.functions.hashing import SPLITS
from versegate.functions.labels import LABELS
from versegate.models.classifiers import (
    FAMILIES,
    Family,
    TrainingSet,
    fit_classifier,
    build_perceptron_family,
    with_scores,
)
from versegate.models.encoders import DenseEncoder
from versegate.models.perceptron import Perceptron
from versegate.models.song_model import SongModel, load_encoder, save_encoder
from versegate.models.term_weights import term_weights
from versegate.models.tfidf import fitted_tfidf
from versegate.operators.embeddings import as_features, filter_valid_embeddings
from versegate.operators.sampling import (
    ID_AND_TEXT_KEY,
    SMALL_SAMPLE_FRACTION,
    union_splits,
    stratified_sample,
)
from versegate.operators.terms import MIN_DOCUMENT_FREQUENCY
from versegate.plans.resources import REPRESENTATIONS, Resources
from versegate.plans.runs import (
    CorpusPaths,
    OutputPaths,
    RunResult,
    StepTimer,
    evaluate,
    read_songs,
)
from versegate.session import concurrent_partition_writes
from versegate.sources import filesystem
from versegate.sources.tables import read_table, store
from versegate.sources.workspace import job_scratch


class _EmbeddedSplits(NamedTuple):
    """An encoder fitted on the training split, with validated features for both splits."""

    encoder: DenseEncoder
    train: DataFrame
    test: DataFrame
    # Training rows with ``features`` as plain arrays, which NumPy reads without conversion.
    flat_train: DataFrame | None = None


def build_features(
    corpus: CorpusPaths, output: str, representation: str, given: Resources
) -> DataFrame:
    """Overwrite ``train`` and ``test`` under ``output`` with validated MLlib feature vectors.

    The fitted encoder is saved alongside them for use by ``train_on_features``.
    """
    for split in SPLITS:
        filesystem.require_no_overlap(
            given.spark, f"{output}/{split}", corpus.train, corpus.test
        )
    with job_scratch(given.spark, "features") as scratch_dir:
        splits = _embed_splits(
            *corpus.read(given.spark), representation, given, scratch_dir
        )
        train = store(splits.train, f"{output}/train")
        test = store(splits.test, f"{output}/test")
        save_encoder(given.spark, splits.encoder, output)
    return union_splits(train, test)


def train_network(
    corpus: CorpusPaths,
    output: str,
    representation: str,
    given: Resources,
    settings: Mapping[str, object] | None = None,
) -> RunResult:
    """Train an MLP on the full training split, using one of the ``REPRESENTATIONS``."""
    outputs = OutputPaths(output)
    timer = StepTimer(given.spark)
    train, test = corpus.read(given.spark)
    with job_scratch(given.spark, "training") as scratch_dir:
        with timer.step("embed"):
            splits = _embed_splits(train, test, representation, given, scratch_dir)
        return _train_and_score(
            f"{representation}_mlp", splits, settings or {}, outputs, timer
        )


def train_and_save_network(
    train_path: str, output: str, representation: str, given: Resources
) -> None:
    """Train an MLP on an entire table and save only the model, skipping evaluation."""
    train = read_songs(given.spark, train_path)
    with job_scratch(given.spark, "training") as scratch_dir:
        model, _ = _fit_network(
            _embed_splits(train, train.limit(0), representation, given, scratch_dir), {}
        )
        model.save(OutputPaths(output).model)


def train_on_features(
    spark: SparkSession,
    features: str,
    output: str,
    settings: Mapping[str, object] | None = None,
) -> RunResult:
    """Train an MLP on the output of ``build_features`` without recomputing embeddings."""
    split_dfs = (read_table(spark, f"{features}/{split}") for split in SPLITS)
    splits = _EmbeddedSplits(load_encoder(spark, features), *split_dfs)
    outputs = OutputPaths(output)
    timer = StepTimer(spark)
    return _train_and_score(
        "stored_features_mlp", splits, settings or {}, outputs, timer
    )


def train_network_on_sample(
    corpus: CorpusPaths,
    output: str,
    representation: str,
    given: Resources,
    train_fraction: float | None = SMALL_SAMPLE_FRACTION,
    test_fraction: float | None = None,
    settings: Mapping[str, object] | None = None,
) -> RunResult:
    """Train an MLP on a stratified sample and evaluate its hard predictions.

    Classes are represented as strings in ``label_str`` and ``prediction_str``. The score is the
    predicted class rather than a probability.
    """
    outputs = OutputPaths(output)
    timer = StepTimer(given.spark)
    train, test = (
        stratified_sample(df, fraction, ID_AND_TEXT_KEY).withColumn(
            "label_str", _class_as_string("label")
        )
        for df, fraction in zip(
            corpus.read(given.spark), (train_fraction, test_fraction)
        )
    )
    with job_scratch(given.spark, "training") as scratch_dir:
        with timer.step("embed"):
            splits = _embed_splits(train, test, representation, given, scratch_dir)
        with timer.step("train"):
            model, metadata = _fit_network(splits, settings or {})
        with timer.step("infer"):
            hard_predictions = _to_hard_predictions(
                with_scores(model.classifier, splits.test)
            )
            predictions = store(hard_predictions, outputs.predictions)
        metadata["test_rows"] = predictions.count()
        metadata.update(train_fraction=train_fraction, test_fraction=test_fraction)
        name = f"sampled_{representation}_mlp"
        return _finalise_run(name, model, predictions, outputs, timer, metadata)


def train_on_tfidf(
    corpus: CorpusPaths,
    output: str,
    family: str,
    given: Resources,
    settings: Mapping[str, object] | None = None,
) -> RunResult:
    """Train one of the classifier ``FAMILIES`` on hashed TF-IDF features."""
    outputs = OutputPaths(output)
    timer = StepTimer(given.spark)
    train, test = corpus.read(given.spark)
    configured_family = FAMILIES[family].with_settings(**(settings or {}))
    with timer.step("train"):
        model = fit_tfidf_model(train, given.stop_list(), configured_family)
    with timer.step("infer"):
        predictions = store(model.predict(test), outputs.predictions)
    return _finalise_run(
        family, model, predictions, outputs, timer, configured_family.settings
    )


def store_term_weights(
    train_path: str, output: str, given: Resources, min_df: int = MIN_DOCUMENT_FREQUENCY
) -> DataFrame:
    """Overwrite ``output`` with per-term weights from an interpretable logistic regression."""
    filesystem.require_no_overlap(given.spark, output, train_path)
    train = read_songs(given.spark, train_path)
    return store(term_weights(train, given.stop_list(), min_df), output)


def fit_tfidf_model(
    train: DataFrame, stop_words: Sequence[str], family: Family
) -> SongModel:
    """Fit a hashed TF-IDF encoder and a classifier without saving any output."""
    with fitted_tfidf(train, stop_words) as (encoder, features):
        return SongModel(encoder, fit_classifier(family, TrainingSet.of(features)))


def _embed_splits(
    train: DataFrame,
    test: DataFrame,
    representation: str,
    given: Resources,
    scratch_dir: str,
) -> _EmbeddedSplits:
    """Embed both splits and materialise the embeddings before validating their dimension.

    Reading them back from storage means the encoder runs once per song, even with repeated reads
    or executor loss.
    """
    encoder = REPRESENTATIONS[representation](train, given)
    embeddings_df = encoder.embed(union_splits(train, test))
    with concurrent_partition_writes(given.spark, len(SPLITS)):
        staged_df = store(embeddings_df, f"{scratch_dir}/embeddings", ["split"])
    features = as_features(staged_df, encoder.dimension)
    split_dfs = (
        features.filter(col("split") == split).drop("split") for split in SPLITS
    )
    flat_train = filter_valid_embeddings(staged_df, encoder.dimension).filter(
        "split = 'train'"
    )
    return _EmbeddedSplits(
        encoder, *split_dfs, flat_train.selectExpr("embedding AS features", "label")
    )


def _train_and_score(
    name: str,
    splits: _EmbeddedSplits,
    settings: Mapping[str, object],
    outputs: OutputPaths,
    timer: StepTimer,
) -> RunResult:
    with timer.step("train"):
        model, metadata = _fit_network(splits, settings)
    with timer.step("infer"):
        predictions = store(
            with_scores(model.classifier, splits.test), outputs.predictions
        )
    return _finalise_run(name, model, predictions, outputs, timer, metadata)


def _fit_network(
    splits: _EmbeddedSplits, settings: Mapping[str, object]
) -> tuple[SongModel, dict]:
    """Fit an MLP and return the model with its training metadata.

    By default, each of the two hidden layers is half as wide as the previous layer.
    """
    embedding_dim = splits.encoder.dimension
    layers = settings.get(
        "layers", [embedding_dim, embedding_dim // 2, embedding_dim // 4, len(LABELS)]
    )
    training_set = TrainingSet.of(splits.train)
    parallelism = splits.train.sparkSession.sparkContext.defaultParallelism
    family = build_perceptron_family(
        layers, training_set.n_rows, parallelism
    ).with_settings(**settings)
    if family.estimator is Perceptron and splits.flat_train is not None:
        training_set = replace(training_set, rows=splits.flat_train)
    classifier = fit_classifier(family, training_set)
    metadata = {
        "embedding_dim": embedding_dim,
        "mlp_layers": layers,
        "train_rows": training_set.n_rows,
    }
    return SongModel(splits.encoder, classifier), {**settings, **metadata}


def _to_hard_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "song_id",
        "label",
        _class_as_string("prediction").alias("prediction_str"),
        "prediction",
        col("prediction").alias("score"),
    )


def _class_as_string(class_col: str) -> Column:
    return col(class_col).cast("int").cast("string")


def _finalise_run(
    name: str,
    model: SongModel,
    predictions: DataFrame,
    outputs: OutputPaths,
    timer: StepTimer,
    metadata: Mapping[str, object],
) -> RunResult:
    """Save the model, evaluate its predictions and publish the metrics.

    Metrics are published last so that a run that fails to save its model publishes none.
    """
    model.save(outputs.model)
    result = evaluate(name, predictions, timer, metadata)
    result.publish(outputs)
    return result
