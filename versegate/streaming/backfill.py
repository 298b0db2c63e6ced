"""Backfill a streaming job's output by replaying a stored table in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from versegate.sources import filesystem
from versegate.sources.tables import store
from versegate.sources.workspace import scratch_folder
from versegate.streaming.runner import FileStreamConfig

NUM_BATCHES = 3

Writer = Callable[[DataFrame, str, list[str]], object]


def backfill(
    history_df: DataFrame,
    config: FileStreamConfig,
    job: Callable[[FileStreamConfig], DataFrame],
    write: Writer = store,
    n_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay rows unchanged into the landing folder in batches and return the job's final result.

    The job stops after processing each batch and resumes from its checkpoint for the next.
    ``write(df, folder, partition_by)`` writes the input files, as Parquet by default.
    """
    spark = config.spark
    filesystem.make_folder(spark, config.landing)
    batched_df = history_df.withColumn(
        "delivery", monotonically_increasing_id() % n_batches
    )
    with scratch_folder(spark, "backfill", config.output) as staging_path:
        write(batched_df, f"{staging_path}/files", ["delivery"])
        for batch_id in range(n_batches):
            batch_path = f"{staging_path}/files/delivery={batch_id}"
            if filesystem.exists(spark, batch_path):
                filesystem.move(
                    spark, batch_path, f"{config.landing}/backfill-{batch_id}"
                )
            result_df = job(config)
    return result_df
