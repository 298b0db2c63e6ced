"""Check that results are unchanged when executor failures lose shuffle and cached data."""

import threading
from contextlib import contextmanager

import pytest

from tests.support.comparing import assert_same_rows, records
from versegate.queries import evaluation, preparation, terms

N_EXECUTOR_LOSSES = 3
SECONDS_BETWEEN_LOSSES = 0.2


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        block_manager.master().removeRdd(rdd_id, False)


@contextmanager
def repeated_losses(spark):
    """Simulate executor losses while the block runs, staying below Spark's stage attempt limit."""
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(N_EXECUTOR_LOSSES):
            if not stop_event.wait(SECONDS_BETWEEN_LOSSES):
                simulate_executor_loss(spark)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        preparation.etl_train_test,
        terms.word_vocabulary,
        evaluation.roc_curve,
        evaluation.write_metrics_documents,
    ],
)
def test_results_unchanged_by_executor_loss_during_and_after_query(
    spark, folders, query
):
    expected = records(query(spark, folders["small"]))
    with repeated_losses(spark):
        result_df = query(spark, folders["small"])
    simulate_executor_loss(spark)
    assert_same_rows(records(result_df), expected)
