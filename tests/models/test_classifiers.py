from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector

from tests.support.comparing import table, collect_sorted_rows
from versegate.models.classifiers import (
    FAMILIES,
    TrainingSet,
    fit_classifier,
    build_perceptron_family,
    with_scores,
)
from versegate.operators.layout import count_rows_per_partition


def features(spark, rows):
    df = table(spark, "features array<double>, label int", rows)
    return df.withColumn("features", array_to_vector(df.features))


@pytest.mark.parametrize(
    ("family", "labels", "expected"),
    [
        ("logistic_regression", [], (0.0, 0.0)),
        ("naive_bayes", [1, 1], (1.0, 1.0)),
        ("linear_svm", [0, 0], (0.0, -1.0)),
        ("boosted_trees", [1, 1, 1, 0], (1.0, 0.75)),
    ],
)
def test_degenerate_training_set_falls_back_to_class_prior(
    spark, family, labels, expected
):
    training = TrainingSet.of(
        features(spark, [([0.0, 2.0], label) for label in labels])
    )
    model = fit_classifier(FAMILIES[family], training)
    scored = with_scores(model, features(spark, [([5.0, 1.0], 0)]))
    assert collect_sorted_rows(scored.select("prediction", "score")) == [expected]


@pytest.mark.parametrize(
    ("stored", "min_rows", "tasks"), [(1, 500, 2), (40, 250, 4), (40, 1, 40)]
)
def test_training_partition_count_respects_min_rows_per_task(
    spark, stored, min_rows, tasks
):
    df = spark.range(1000, numPartitions=stored).selectExpr(
        "id AS features", "id % 2 AS label"
    )
    training = TrainingSet.of(df)
    assert (training.n_rows, training.n_explicit, training.n_partitions) == (
        1000,
        500,
        stored,
    )
    family = replace(FAMILIES["boosted_trees"], min_rows_per_task=min_rows)
    assert tasks <= training.in_tasks(family).rdd.getNumPartitions() <= 1000 // min_rows


@pytest.mark.parametrize(
    ("family", "evened"), [("random_forest", True), ("naive_bayes", False)]
)
def test_rebalances_skewed_partitions_only_for_expensive_models(spark, family, evened):
    skewed_df = spark.range(4000, numPartitions=2).filter("id < 1900 OR id >= 3900")
    training = TrainingSet.of(skewed_df.selectExpr("id AS features", "id % 2 AS label"))
    sizes = {
        n
        for _, n in collect_sorted_rows(
            count_rows_per_partition(training.in_tasks(FAMILIES[family]))
        )
    }
    assert (len(sizes) == 1) == evened


def count_training_partitions(spark, family, n_rows: int) -> int:
    df = spark.range(1, numPartitions=1).selectExpr("id AS features", "id AS label")
    return (
        TrainingSet(df, n_rows, n_rows // 4, 1, n_rows)
        .in_tasks(family)
        .rdd.getNumPartitions()
    )


def test_boosting_uses_large_partitions_to_limit_shuffle(spark):
    assert (
        100_000
        <= 5_000_000
        / count_training_partitions(spark, FAMILIES["boosted_trees"], 5_000_000)
        <= 128_000
    )


@pytest.mark.parametrize("n_rows", [800_000, 4_800_000])
def test_gradient_shuffle_per_pass_is_much_smaller_than_input(spark, n_rows):
    n_weights = 513 * 256 + 257 * 128 + 129 * 2
    n_tasks = count_training_partitions(
        spark, build_perceptron_family([512, 256, 128, 2], n_rows), n_rows
    )
    assert n_tasks * n_weights < n_rows * 512 / 100


@pytest.mark.parametrize(
    ("n_rows", "cores", "tasks"),
    [(80_000, 6, 6), (800_000, 12, 12), (4_800_000, 12, 36)],
)
def test_large_perceptron_task_count_is_small_multiple_of_cores(
    spark, n_rows, cores, tasks
):
    assert (
        count_training_partitions(
            spark, build_perceptron_family([512, 256, 128, 2], n_rows, cores), n_rows
        )
        == tasks
    )
