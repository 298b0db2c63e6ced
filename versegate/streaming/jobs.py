"""Streaming jobs. Each takes a ``FileStreamConfig`` and returns its stored output table.

No job sets a watermark, so late data is never dropped. State that would grow without bound, such
as every text seen so far, is kept in the output table instead of the state store.
"""

from pyspark.sql import DataFrame, SparkSession

from versegate.operators.corpus import clean_songs
from versegate.operators.decisions import Detector, ThresholdRule, alerts
from versegate.operators.evaluation import decided, outcome_counts, with_measures
from versegate.operators.profiling import daily_label_counts
from versegate.plans.preparation import corpus_table, merge_delivery
from versegate.session import bulk_file_listing
from versegate.sources import filesystem, song_csv
from versegate.sources.keyed_table import KeyedTable
from versegate.sources.tables import read_if_exists, store, create_summary_table
from versegate.streaming.runner import FileStreamConfig, await_streams

# Read schemas for the incoming Parquet files.
RAW_SONGS_SCHEMA = "song_id bigint, text string, explicit string"
DATED_FLAGS_SCHEMA = "explicit string, added_at timestamp_ntz"
PREDICTIONS_SCHEMA = "model string, label int, prediction double"
ANNOTATIONS_SCHEMA = (
    "song_id bigint, model string, label int,"
    " annotations array<struct<result: string, metadata: map<string, string>>>"
)


def ingest_csv(
    feed: FileStreamConfig,
    by_header: bool = True,
    large_bytes: int = song_csv.LARGE_FILE_BYTES,
) -> DataFrame:
    """Append each CSV file's records to a raw table exactly once, with their ``source_file``.

    With ``by_header``, new columns are merged into the schema and an invalid header fails the
    stream. Large files use a separate stream that splits each file across multiple tasks.
    """

    def append_records(records_df: DataFrame, batch_name: str) -> None:
        with song_csv.parsed(records_df, by_header) as songs_df:
            _write_batch(songs_df, feed, batch_name)

    def append_small_files(batch_df: DataFrame, batch_id: int) -> None:
        append_records(batch_df, f"small-{batch_id}")

    def append_large_files(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            append_records(song_csv.join_lines(batch_df), f"large-{batch_id}")

    with bulk_file_listing(feed.spark):
        records_df = song_csv.small_file_records(
            feed.reader(), feed.landing, large_bytes
        )
        lines_df = song_csv.large_file_lines(feed.reader(), feed.landing, large_bytes)
        small_files_query = feed.start("small", records_df, append_small_files)
        await_streams(
            small_files_query, feed.start("large", lines_df, append_large_files)
        )
    if filesystem.exists(feed.spark, feed.table):
        return feed.spark.read.parquet(
            feed.table, mergeSchema=True, recursiveFileLookup=True
        )
    columns = (f"{name} string" for name in ("source_file", *song_csv.SONG_COLUMNS))
    return create_summary_table(feed.spark, [], ", ".join(columns))


def maintain_corpus(feed: FileStreamConfig) -> DataFrame:
    """Upsert incoming raw songs into clean, deduplicated train and test tables."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_delivery(batch_df, feed.table, f"batch-{batch_id}")

    await_streams(feed.start("corpus", feed.rows(RAW_SONGS_SCHEMA), merge_batch))
    return corpus_table(feed.spark, feed.table).read()


def score_songs(feed: FileStreamConfig, detector: Detector) -> DataFrame:
    """Clean incoming raw songs and append predictions for those that meet the minimum length."""

    def predict(raw_df: DataFrame) -> DataFrame:
        return detector.decide(clean_songs(raw_df))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(predict(batch_df), feed, str(batch_id))

    await_streams(feed.start("scores", feed.rows(RAW_SONGS_SCHEMA), append_batch))
    return _read_output_table(
        feed, predict(create_summary_table(feed.spark, [], RAW_SONGS_SCHEMA))
    )


def raise_alerts(
    feed: FileStreamConfig, rule: ThresholdRule = ThresholdRule()
) -> DataFrame:
    """Upsert one alert per song and trigger label, keeping the highest score seen."""

    def get_alerts_table(spark: SparkSession) -> KeyedTable:
        schema = "song_id bigint, trigger_label string, max_score double"
        key_cols = ["song_id", "trigger_label"]
        return KeyedTable(
            spark, feed.table, schema, key_cols, ["max_score"], highest_wins=True
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_alerts_table(batch_df.sparkSession).upsert(
            alerts(batch_df), f"batch-{batch_id}"
        )

    await_streams(
        feed.start("alerts", rule.decide(feed.rows(ANNOTATIONS_SCHEMA)), upsert_batch)
    )
    return get_alerts_table(feed.spark).read()


def watch_daily_labels(feed: FileStreamConfig) -> DataFrame:
    """Maintain the class balance and invalid flag count for each arrival date."""
    return _maintain_running_totals(
        feed, daily_label_counts(feed.rows(DATED_FLAGS_SCHEMA))
    )


def watch_model_quality(feed: FileStreamConfig) -> DataFrame:
    """Update each model's confusion matrix counts, accuracy and F1 as predictions arrive."""
    counts_df = outcome_counts(decided(feed.rows(PREDICTIONS_SCHEMA)), ["model"])
    return _maintain_running_totals(
        feed, with_measures(counts_df, "accuracy", "f1_explicit")
    )


def _write_batch(df: DataFrame, feed: FileStreamConfig, batch_name: str) -> None:
    """Overwrite the micro-batch's own partition, so retries are idempotent."""
    store(df, f"{feed.table}/batch={batch_name}")


def _maintain_running_totals(feed: FileStreamConfig, totals_df: DataFrame) -> DataFrame:
    await_streams(
        feed.start("totals", totals_df, lambda df, _: store(df, feed.table), "complete")
    )
    return _read_output_table(feed, totals_df)


def _read_output_table(feed: FileStreamConfig, template_df: DataFrame) -> DataFrame:
    return read_if_exists(feed.spark, feed.table, template_df.schema.toDDL())
