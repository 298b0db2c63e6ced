import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, rand

from tests.support.comparing import table, collect_sorted_rows
from tests.support.traffic import traffic
from versegate.models import perceptron as network
from versegate.models.classifiers import (
    TrainingSet,
    fit_classifier,
    build_perceptron_family,
    with_scores,
)
from versegate.models.descent import descend
from versegate.models.perceptron import Perceptron

POINTS = np.random.default_rng(0).normal(size=(1200, 6)).astype(np.float32)
LABELS = (POINTS[:, 0] * POINTS[:, 1] + POINTS[:, 2] > 0.5).astype(int)
# With blockSize=1, MLlib also weights all rows equally regardless of partitioning.
MODEL_PARAMS = {"layers": [6, 5, 4, 2], "maxIter": 8, "seed": 42, "blockSize": 1}


@pytest.fixture(scope="module")
def songs(spark):
    rows = [*zip(range(len(LABELS)), POINTS.tolist(), LABELS.tolist())]
    df = table(spark, "song_id bigint, features array<double>, label int", rows)
    return (
        df.withColumn("features", array_to_vector(df.features)).repartition(2).cache()
    )


def test_numpy_model_matches_mllib_and_round_trips(songs, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "MERGE_FAN_IN", 1)
    numpy_model = Perceptron(**MODEL_PARAMS).fit(songs)
    mllib_model = MultilayerPerceptronClassifier(**MODEL_PARAMS).fit(songs)
    assert numpy_model.weights.toArray() == pytest.approx(
        mllib_model.weights.toArray(), abs=1e-3
    )

    PipelineModel([numpy_model]).save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert loaded.stages[0].getMaxIter() == MODEL_PARAMS["maxIter"]
    assert collect_sorted_rows(with_scores(loaded, songs)) == collect_sorted_rows(
        with_scores(PipelineModel([numpy_model]), songs)
    )


def test_large_training_set_uses_numpy_with_same_settings():
    small, large = (
        build_perceptron_family([512, 256, 128, 2], n_rows) for n_rows in (800, 800_000)
    )
    assert (small.estimator, large.estimator) == (
        MultilayerPerceptronClassifier,
        Perceptron,
    )
    assert (
        large.with_settings(tol=0.1).settings == small.with_settings(tol=0.1).settings
    )


def test_rebalancing_shuffles_float32_features_and_keeps_all_rows(spark):
    n_rows, n_features = 20_000, 32
    features = array(*(rand(seed) for seed in range(n_features)))
    df = spark.range(n_rows, numPartitions=3).select(
        array_to_vector(features).alias("features"),
        (col("id") < 5000).cast("int").alias("label"),
    )
    training = TrainingSet.of(df)
    family = build_perceptron_family([n_features, 4, 2], n_rows).with_settings(
        maxIter=2
    )
    with traffic(spark) as metrics:
        (rebalanced_model,) = fit_classifier(family, training).stages
    assert 0 < metrics["shuffleWriteBytes"] < 1.1 * 4 * n_rows * n_features

    baseline_model = Perceptron(**family.settings).fit(df)
    assert rebalanced_model.weights.toArray() == pytest.approx(
        baseline_model.weights.toArray(), abs=1e-5
    )


def test_small_gradients_give_same_model_without_shuffle(spark, songs, monkeypatch):
    songs.count()
    with traffic(spark) as metrics:
        no_shuffle_model = Perceptron(**MODEL_PARAMS).fit(songs)
    assert metrics["shuffleWriteBytes"] == 0

    monkeypatch.setattr(network, "MAX_FETCHED_NUMBERS", len(no_shuffle_model.weights))
    with traffic(spark) as metrics:
        shuffle_model = Perceptron(**MODEL_PARAMS).fit(songs)
    assert metrics["shuffleWriteBytes"] > 0
    assert no_shuffle_model.weights == shuffle_model.weights


@pytest.mark.parametrize("solver", ["l-bfgs", "gd"])
def test_float_arrays_train_same_model_as_vectors(songs, solver):
    estimator = Perceptron(**MODEL_PARAMS | {"maxIter": 2, "solver": solver})
    array_df = songs.withColumn("features", vector_to_array(songs.features, "float32"))
    expected = estimator.fit(songs).weights.toArray()
    assert estimator.fit_in_tasks(array_df, 7).weights.toArray() == pytest.approx(
        expected, abs=1e-5
    )


def test_numpy_scores_match_mllib_regardless_of_partitioning(songs):
    model = MultilayerPerceptronClassifier(**MODEL_PARAMS).fit(songs)
    scored = with_scores(PipelineModel([model]), songs)
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()

    mllib_scored = model.transform(songs).withColumn(
        "score", vector_to_array(col("probability"))[1]
    )
    expected = np.array(collect_sorted_rows(mllib_scored.select(scored.columns)))
    assert np.array(collect_sorted_rows(scored)) == pytest.approx(expected, abs=1e-12)
    assert collect_sorted_rows(
        with_scores(PipelineModel([model]), songs.repartition(7))
    ) == collect_sorted_rows(scored)


def test_rejects_mismatched_input_layer_size(songs):
    with pytest.raises(Exception, match="The first layer takes 3 numbers, not 6"):
        Perceptron(layers=[3, 2]).fit(songs)


def test_optimizer_minimizes_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(gradient)

    assert descend(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-9) == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_optimizer_returns_initial_point_when_no_step_reduces_loss():
    assert descend(lambda _: (1.0, np.ones(2)), np.zeros(2), 100, 1e-6).tolist() == [
        0,
        0,
    ]


def test_optimizer_result_is_independent_of_blas_thread_count():
    """Multithreading would change rounding. The thread count is fixed on first NumPy import."""
    script = """
import hashlib
import numpy as np
from versegate.models.descent import descend

bends = np.linspace(1, 1000, 50_000)
end = descend(lambda x: ((bends * x * x).sum(), 2 * bends * x), np.cos(bends), 15, 1e-9)
print(hashlib.sha256(end).hexdigest())
"""

    def run_with_threads(n_threads: str) -> bytes:
        env_vars = {
            "OPENBLAS_NUM_THREADS": n_threads,
            "PYTHONPATH": os.pathsep.join(sys.path),
        }
        return subprocess.check_output(
            [sys.executable, "-c", script], env=os.environ | env_vars
        )

    assert run_with_threads("1") == run_with_threads("4")
