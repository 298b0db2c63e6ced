"""Run checkpointed streaming queries that can restart without duplicates or data loss."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from versegate.session import temporary_setting
from versegate.sources import filesystem

MAX_BYTES_PER_BATCH = 256 * 1024**3
# By default Spark skips a file that is more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
# State is only one row per day or model, and tasks pre-aggregate their rows before the shuffle.
STATE_PARTITIONS = 2

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamConfig:
    """Landing folder, output folder and trigger interval for a file-based streaming job.

    With an interval such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes all available files and returns; the next run resumes from the checkpoint.
    """

    spark: SparkSession
    landing: str
    output: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """Path of the job's output table."""
        return f"{self.output}/table"

    def reader(self) -> DataStreamReader:
        """Return a stream reader that limits micro-batch size and does not skip late files."""
        filesystem.require_exists(self.spark, self.landing, "Landing folder")
        options = {
            "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
            "maxFileAge": MAX_FILE_AGE,
        }
        return self.spark.readStream.options(**options)

    def rows(self, schema: str) -> DataFrame:
        """Stream Parquet files from the landing folder with the given schema."""
        return (
            self.reader().schema(schema).parquet(self.landing, recursiveFileLookup=True)
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``.

        An uncommitted batch is replayed after a failure, so the handler must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoints/{name}"
        )
        if output_mode == "append":
            return writer.start()
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        ):
            return writer.start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
