"""Shared helpers for model jobs: inputs, output paths, step timing and metrics."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from versegate.functions import metrics
from versegate.operators.corpus import select_song_columns
from versegate.operators.evaluation import quality_summary
from versegate.session import labelled
from versegate.sources.documents import write_document
from versegate.sources.tables import log_shape, read_table, spread

log = logging.getLogger(__name__)


def read_songs(spark: SparkSession, path: str) -> DataFrame:
    """Read songs from a prepared table, partitioned for expensive per-row processing."""
    return spread(select_song_columns(read_table(spark, path)))


@dataclass(frozen=True)
class CorpusPaths:
    """Paths of the prepared train and test tables."""

    train: str
    test: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the train and test songs, logging the shape of each table."""
        train, test = (read_table(spark, path) for path in (self.train, self.test))
        log_shape("train", train)
        log_shape("test", test)
        return spread(select_song_columns(train)), spread(select_song_columns(test))


class OutputPaths:
    """Output paths of a model job, all under one directory."""

    def __init__(self, folder: str):
        self.model = f"{folder}/model"
        self.metrics = f"{folder}/metrics"
        self.predictions = f"{folder}/predictions"
        self.preview = f"{folder}/preview"
        self.progress = f"{folder}/progress.json"


class Stopped(BaseException):
    """Raised when a job is asked to stop. Treated as an interrupt, so it is never retried."""


def stop_after(last_step: object) -> Callable[[object], None]:
    """Return an ``on_stored`` callback that stops a resumable job once ``last_step`` is saved."""

    def stop_if_last_step(step: object) -> None:
        if step == last_step:
            raise Stopped(f"Stopped after {step}")

    return stop_if_last_step


class StepTimer:
    """Times the steps of a job and labels their Spark jobs with the step name."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._started = time.monotonic()
        self._steps = {}

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Time the enclosed block as a named step."""
        start_time = time.monotonic()
        with labelled(self._spark, name):
            yield
        self._steps[name] = time.monotonic() - start_time
        log.info("Step %s took %.1f s", name, self._steps[name])

    def times(self) -> dict[str, float]:
        """Return ``<step>_time_s`` for each completed step and the elapsed ``total_time_s``."""
        durations = {**self._steps, "total": time.monotonic() - self._started}
        return {
            f"{name}_time_s": round(seconds, 1) for name, seconds in durations.items()
        }


@dataclass(frozen=True)
class RunResult:
    """A model's predictions, unrounded ``quality`` metrics and metrics ``document``."""

    predictions: DataFrame
    quality: dict
    document: dict

    def publish(self, outputs: OutputPaths) -> None:
        """Overwrite the metrics document."""
        write_document(self.predictions.sparkSession, outputs.metrics, self.document)
        log.info("Metrics at %s: %s", outputs.metrics, self.document)


def evaluate(
    model_name: str,
    predictions: DataFrame,
    timer: StepTimer,
    metadata: Mapping | None = None,
    null_if_absent: bool = True,
) -> RunResult:
    """Evaluate predictions and build a metrics document with step timings and run ``metadata``."""
    published_struct = metrics.as_structs([metrics.published_metrics()])[0]
    with timer.step("eval"):
        summary = quality_summary(predictions, null_if_absent=null_if_absent)
        quality = (
            summary.withColumn("published", published_struct)
            .first()
            .asDict(recursive=True)
        )
    metric_values = {"n_rows": quality["n_rows"], **quality.pop("published")}
    document = {
        "model": model_name,
        **metric_values,
        **(metadata or {}),
        **timer.times(),
    }
    return RunResult(predictions, quality, document)
