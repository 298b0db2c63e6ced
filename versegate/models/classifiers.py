"""Classifier families, their hyperparameters, and shared training and scoring logic."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from inspect import signature

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml import classification as ml
from pyspark.ml.feature import SQLTransformer, VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, lit, spark_partition_id

from versegate.functions.hashing import SEED
from versegate.functions.labels import CLEAN, EXPLICIT, LABELS, as_prediction
from versegate.models.perceptron import Perceptron, class_probability
from versegate.models.trees import BoostedTrees, RandomForest
from versegate.operators.layout import with_column_computed_once

log = logging.getLogger(__name__)

# Each task sends a full gradient per iteration. MLlib sums them with a two-level tree aggregation,
# so this cap limits the fan-in to 128 gradients.
MAX_TASKS = 128**2
# Expensive training jobs use a multiple of TASK_MULTIPLE tasks, each up to MAX_TASK_STRETCH times
# the minimum task size. With these defaults, task count depends on row count, not cluster size.
TASK_MULTIPLE = 8
MAX_TASK_STRETCH = 16
# Partitions count as balanced if the largest has at most this many times the mean row count.
MAX_SKEW = 1.1
# Minimum rows * weights for a perceptron task to outweigh its scheduling overhead.
MIN_WEIGHT_OPS_PER_TASK = 30_000_000
# Row count at which NumPy's faster matrix products offset the Python worker overhead of each pass.
MIN_ROWS_FOR_NUMPY = 20_000
# Minimum rows * features for a NumPy task to outweigh its scheduling overhead.
MIN_VALUES_PER_TASK = 1_250_000
# Each NumPy task makes a Python call and sends a gradient on every pass. The largest holds 320 MB.
MAX_NUMPY_TASK_STRETCH = 64


@dataclass(frozen=True)
class Family:
    """An MLlib classifier with its hyperparameters and task sizing settings."""

    estimator: type[Estimator]
    settings: Mapping[str, object]
    # Below this row count, scheduling overhead exceeds a task's run time in every iteration.
    min_rows_per_task: int = 20_000
    # Whether iterations are so cheap that rebalancing partitions is not worth a shuffle.
    is_light: bool = False
    # Whether to drop zero-variance features before fitting.
    skip_constant_features: bool = False
    # Whether the score is a signed margin instead of a probability.
    gives_margin: bool = False
    # The task count is a multiple of ``task_multiple``, and each task holds up to
    # ``max_task_stretch * min_rows_per_task`` rows.
    task_multiple: int = TASK_MULTIPLE
    max_task_stretch: int = MAX_TASK_STRETCH

    def with_settings(self, **settings: object) -> "Family":
        """Return a copy of this family with the given MLlib parameters overridden."""
        if unknown := settings.keys() - signature(self.estimator).parameters.keys():
            raise ValueError(
                f"{self.estimator.__name__} has no parameters {sorted(unknown)}."
            )
        return replace(self, settings={**self.settings, **settings})


FAMILIES = {
    "naive_bayes": Family(
        ml.NaiveBayes,
        {"modelType": "multinomial", "smoothing": 1.0},
        is_light=True,
    ),
    "logistic_regression": Family(
        ml.LogisticRegression,
        {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.0},
        is_light=True,
    ),
    "linear_svm": Family(
        ml.LinearSVC,
        {"maxIter": 100, "regParam": 0.01},
        is_light=True,
        skip_constant_features=True,
        gives_margin=True,
    ),
    "random_forest": Family(
        RandomForest,
        {"numTrees": 100, "maxDepth": 10, "seed": SEED},
        min_rows_per_task=1_000,
    ),
    "boosted_trees": Family(
        BoostedTrees,
        {"maxIter": 50, "maxDepth": 5, "stepSize": 0.1, "seed": SEED},
        # Each task shuffles partial aggregates per level of each tree, so use fewer, larger tasks.
        min_rows_per_task=8_000,
    ),
}


def build_perceptron_family(
    layers: Sequence[int], n_rows: int = 0, cores: int = TASK_MULTIPLE
) -> Family:
    """Build a multilayer perceptron family from layer sizes, including input and output layers.

    The training row count selects the backend for matrix multiplication: MLlib or NumPy. The NumPy
    task count is a multiple of ``cores``, so no core is idle during the last wave of each pass.
    """
    settings = {"layers": list(layers), "maxIter": 100, "blockSize": 128, "seed": SEED}
    if n_rows >= MIN_ROWS_FOR_NUMPY:
        return Family(
            Perceptron,
            settings,
            math.ceil(MIN_VALUES_PER_TASK / layers[0]),
            task_multiple=cores,
            max_task_stretch=MAX_NUMPY_TASK_STRETCH,
        )
    n_weights = sum(
        n_inputs * n_outputs for n_inputs, n_outputs in zip(layers, layers[1:])
    )
    min_rows = math.ceil(MIN_WEIGHT_OPS_PER_TASK / n_weights)
    return Family(ml.MultilayerPerceptronClassifier, settings, min_rows)


@dataclass(frozen=True)
class TrainingSet:
    """Materialised rows with ``features`` and ``label``, plus row and partition statistics."""

    rows: DataFrame
    n_rows: int
    n_explicit: int
    n_partitions: int
    n_largest: int

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        """Build a training set from a stored or cached DataFrame in one pass over its labels."""
        partition_counts = df.groupBy(spark_partition_id()).agg(
            F.count("*").alias("n"),
            count_if(col("label") == EXPLICIT).alias("n_explicit"),
        )
        stats = partition_counts.agg(
            F.sum("n"), F.sum("n_explicit"), F.count("*"), F.max("n")
        ).first()
        counts = [count or 0 for count in stats]
        log.info(
            "Training set: %d rows, %d explicit, in %d partitions of up to %d", *counts
        )
        return cls(df.select("features", "label"), *counts)

    @property
    def explicit_share(self) -> float:
        """The fraction of rows labelled explicit, or 0 if there are no rows."""
        return self.n_explicit / max(self.n_rows, 1)

    @property
    def has_both_classes(self) -> bool:
        """Whether both explicit and clean rows are present."""
        return 0 < self.n_explicit < self.n_rows

    def n_tasks(self, family: Family) -> int:
        """Return the number of tasks to use per training iteration."""
        max_useful_tasks = min(
            max(2, math.ceil(self.n_rows / family.min_rows_per_task)), MAX_TASKS
        )
        if family.is_light:
            return max_useful_tasks
        rows_per_wave = (
            family.min_rows_per_task * family.max_task_stretch * family.task_multiple
        )
        return min(
            max_useful_tasks,
            family.task_multiple * math.ceil(self.n_rows / rows_per_wave),
        )

    def is_even(self, n_tasks: int) -> bool:
        """Return whether the rows are already balanced across exactly ``n_tasks`` partitions."""
        return (
            self.n_partitions == n_tasks
            and self.n_largest * n_tasks <= MAX_SKEW * self.n_rows
        )

    def in_tasks(self, family: Family) -> DataFrame:
        """Coalesce or repartition the rows to at most the family's target task count.

        Every iteration waits for its slowest task, so when iterations are expensive, one shuffle to
        remove partition skew pays off many times over.
        """
        n_tasks = self.n_tasks(family)
        if family.is_light:
            return self.rows.coalesce(n_tasks)
        return (
            self.rows
            if self.is_even(n_tasks)
            else self.rows.repartition(max(n_tasks, 1))
        )


def fit_classifier(family: Family, training_set: TrainingSet) -> PipelineModel:
    """Fit a classifier on the executors.

    Falls back to ``fit_constant_model`` for degenerate data that MLlib rejects: no rows, a single
    class, or only constant features.
    """
    if not training_set.has_both_classes:
        return fit_constant_model(family, training_set)
    estimator = family.estimator(**family.settings)
    stages = []
    if family.skip_constant_features:
        selector = VarianceThresholdSelector(outputCol="varying").fit(training_set.rows)
        if not selector.selectedFeatures:
            return fit_constant_model(family, training_set)
        # Clear the selector's per-feature metadata, which would be serialised with every task.
        selected_df = (
            selector.transform(training_set.rows)
            .drop("features")
            .withMetadata("varying", {})
        )
        training_set = replace(training_set, rows=selected_df)
        estimator.setFeaturesCol("varying")
        stages.append(selector)
    n_tasks = training_set.n_tasks(family)
    if isinstance(estimator, Perceptron) and not training_set.is_even(n_tasks):
        return PipelineModel(
            [*stages, estimator.fit_in_tasks(training_set.rows, n_tasks)]
        )
    return PipelineModel([*stages, estimator.fit(training_set.in_tasks(family))])


def with_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``prediction`` and ``score``.

    The score is the probability of the explicit class, or the margin for non-probabilistic models.
    """
    scored_df = _apply_model(model, df)
    if "rawPrediction" in scored_df.columns:
        has_probability = "probability" in scored_df.columns
        output_col, threshold = (
            ("probability", 0.5) if has_probability else ("rawPrediction", 0.0)
        )
        scored_df = scored_df.withColumn(
            "score", vector_to_array(col(output_col))[EXPLICIT]
        )
        scored_df = scored_df.withColumn(
            "prediction", as_prediction(col("score") > threshold)
        )
    return scored_df.select(*df.drop("features").columns, "prediction", "score")


def _apply_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model, using NumPy for a perceptron's matrix products, which are slow in MLlib."""
    *feature_stages, classifier = model.stages
    if not isinstance(classifier, ml.MultilayerPerceptronClassificationModel):
        return model.transform(df)
    features_df = PipelineModel(feature_stages).transform(df)
    scored_df = with_column_computed_once(
        features_df, "score", class_probability(classifier, EXPLICIT)
    )
    return scored_df.withColumn("prediction", as_prediction(col("score") > 0.5))


def naive_bayes_log_odds(
    train_df: DataFrame, df: DataFrame, n_features: int
) -> DataFrame:
    """Fit naive Bayes and replace ``features`` in ``df`` with ``prediction`` and ``log_odds``.

    Probabilities saturate near 0 or 1 on long texts, but log odds still distinguish such songs.
    Each class gets an all-zero pseudo-row of negligible weight, so a missing class is smoothed too.
    """
    augmented_df = with_pseudo_rows(train_df, n_features, value=0.0, weight=1e-100)
    model = ml.NaiveBayes(weightCol="weight", **FAMILIES["naive_bayes"].settings).fit(
        augmented_df
    )
    scored_df = model.transform(df).withColumn(
        "log_joint", vector_to_array(col("rawPrediction"))
    )
    log_odds = col("log_joint")[EXPLICIT] - col("log_joint")[CLEAN]
    return scored_df.select(
        *df.drop("features").columns,
        as_prediction(log_odds > 0).alias("prediction"),
        log_odds.alias("log_odds"),
    )


def with_pseudo_rows(
    train_df: DataFrame, n_features: int, value: float, weight: float
) -> DataFrame:
    """Append one pseudo-row per class, with the given ``weight`` and all features set to ``value``.

    The original training rows get a weight of 1.
    """
    pseudo_rows = train_df.sparkSession.range(len(LABELS), numPartitions=1).select(
        array_to_vector(array_repeat(lit(value), n_features)).alias("features"),
        col("id").alias("label"),
        lit(weight).alias("weight"),
    )
    return train_df.select("features", "label", lit(1.0).alias("weight")).unionByName(
        pseudo_rows
    )


def fit_constant_model(family: Family, training_set: TrainingSet) -> PipelineModel:
    """Return a model that gives every song the same score, based on the explicit class prior."""
    prior = training_set.explicit_share
    score = 2 * prior - 1 if family.gives_margin else prior
    log.warning(
        "Nothing to learn from %d rows: every song scores %s",
        training_set.n_rows,
        score,
    )
    columns = f"{float(prior > 0.5)}D AS prediction, {score}D AS score"
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")]
    )
