"""Streaming queries, backfilled from stored tables in batches with a restart between batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from versegate.plans.resources import DETECTORS
from versegate.queries.tables import Tables
from versegate.sources.exports import unpack_exports, with_file_id
from versegate.sources.tables import spread
from versegate.sources.workspace import scratch_folder
from versegate.streaming import jobs
from versegate.streaming.backfill import backfill
from versegate.streaming.runner import FileStreamConfig


def stream_ingest_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive, processing each file exactly once.

    The final table matches the output of ``ingest_song_csv``.
    """
    tables = Tables(spark, sf_dir)
    exports_df = tables.spread("song_csv_files")
    job = partial(jobs.ingest_csv, by_header=False)
    with _temporary_stream_config(tables) as stream_config:
        return with_file_id(backfill(exports_df, stream_config, job, unpack_exports))


def stream_etl_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the cleaned, deduplicated train and test tables as raw songs arrive.

    The final tables match the output of ``etl_train_test`` regardless of arrival order.
    """
    corpus_df = _backfill(
        Tables(spark, sf_dir), "songs_raw", jobs.RAW_SONGS_SCHEMA, jobs.maintain_corpus
    )
    return corpus_df.select("text", "song_id", "label", "split")


def stream_daily_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the daily class balance and invalid flag count of incoming songs.

    Returns one row per ``day`` of ``added_at`` with ``n_explicit``, ``n_clean``, ``n_unlabelled``
    and the ``explicit_share`` of labelled songs. Late rows count towards their event date.
    """
    return _backfill(
        Tables(spark, sf_dir),
        "songs_raw",
        jobs.DATED_FLAGS_SCHEMA,
        jobs.watch_daily_labels,
    )


def stream_toxic_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep one alert per song and triggering category, handling duplicate and late toxicity scores.

    An alert's ``max_score`` is updated when a higher score arrives.
    """
    df = _backfill(
        Tables(spark, sf_dir),
        "class_annotations",
        jobs.ANNOTATIONS_SCHEMA,
        jobs.raise_alerts,
    )
    return df.select("song_id", "trigger_label", "max_score")


def stream_score_new_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean incoming songs and classify them with a pretrained model.

    Each row with at least five words after cleaning gets one ``prediction`` and ``score``, as in
    ``batched_inference_append``.
    """
    tables = Tables(spark, sf_dir)
    job = partial(
        jobs.score_songs, detector=DETECTORS["threshold"](tables.fixed_length_resources)
    )
    predictions_df = _backfill(tables, "songs_raw", jobs.RAW_SONGS_SCHEMA, job)
    return predictions_df.select("song_id", "prediction", "score")


def stream_running_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each model's evaluation metrics as predictions are appended.

    Returns cumulative confusion counts, ``accuracy`` and ``f1_explicit`` per ``model``.
    """
    tables = Tables(spark, sf_dir)
    return _backfill(
        tables, "run_predictions", jobs.PREDICTIONS_SCHEMA, jobs.watch_model_quality
    )


def _backfill(
    tables: Tables, name: str, schema: str, job: Callable[[FileStreamConfig], DataFrame]
) -> DataFrame:
    history_df = tables.spark.read.schema(schema).parquet(tables.path(name))
    with _temporary_stream_config(tables) as stream_config:
        return backfill(spread(history_df), stream_config, job)


@contextmanager
def _temporary_stream_config(tables: Tables) -> Iterator[FileStreamConfig]:
    """Yield a stream config with a temporary landing directory.

    The directory only holds a copy of a table, so it is deleted on exit.
    """
    with scratch_folder(tables.spark, "landing") as landing_dir:
        yield FileStreamConfig(tables.spark, landing_dir, tables.new_output("stream"))
