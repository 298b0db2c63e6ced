"""Queries that ingest, clean, deduplicate and split the raw catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode_outer, when

from versegate.functions.text import MIN_WORDS, word_count
from versegate.operators import corpus
from versegate.operators.sampling import with_split
from versegate.plans.preparation import (
    corpus_table,
    ingest_csv,
    merge_delivery,
    prepare_corpus,
)
from versegate.queries.tables import Tables
from versegate.sources.exports import with_file_id
from versegate.sources.song_csv import count_records, records_of
from versegate.sources.tables import spread

# Songs added before this date form the initial load; all others form the incremental load.
DELIVERY_START = "2024-03-01"


def ingest_song_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV exports into a raw Parquet table, skipping records with too many fields.

    Returns each ingested record as six untrimmed strings plus its source ``file_id``. Short records
    are padded with nulls, and empty fields are read as null.
    """
    tables = Tables(spark, sf_dir)
    with tables.csv_files() as csv_dir:
        raw_df = ingest_csv(spark, csv_dir, tables.new_output("raw"), by_header=False)
    return with_file_id(raw_df)


def csv_bad_record_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each CSV export that ingestion loads as is, pads or silently skips.

    Returns one row per ``file_id``. ``n_records`` is the sum of ``n_complete`` (six fields),
    ``n_padded`` (fewer) and ``n_skipped`` (more). The header and empty lines are not counted.
    """
    exports_df = Tables(spark, sf_dir).spread("song_csv_files")
    records_df = exports_df.select(
        "file_id", posexplode_outer(records_of(col("content")))
    )
    data_record = when(col("pos") > 0, col("col"))
    return count_records(records_df.withColumn("record", data_record), "file_id")


def etl_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the raw songs to the data lake and write cleaned, deduplicated train and test tables.

    Returns each stored ``text`` with its ``song_id``, ``label`` and ``split``. Songs need a valid
    explicit flag and at least five words after cleaning. The 80/20 split depends only on the text.
    """
    tables = Tables(spark, sf_dir)
    return prepare_corpus(
        spark, tables.path("songs_raw"), tables.new_output("prepared")
    )


def prepared_split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the prepared songs by split and label without writing the corpus.

    Returns ``n_songs`` for each observed combination of ``split`` and ``label``.
    """
    songs_df = with_split(
        corpus.build_corpus(Tables(spark, sf_dir).spread("songs_raw"))
    )
    return songs_df.groupBy("split", "label").agg(count("*").alias("n_songs"))


def clean_lyrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip tags, URLs and symbols from the lyrics and flag those that meet the minimum length.

    Returns one row per raw row with ``clean_text`` (empty for null text), ``n_words`` and
    ``long_enough`` (at least five words).
    """
    raw_df = Tables(spark, sf_dir).spread("songs_raw")
    return (
        corpus.with_clean_text(raw_df.select("song_id", "text"))
        .withColumnRenamed("text", "clean_text")
        .withColumn("n_words", word_count(col("clean_text")))
        .withColumn("long_enough", col("n_words") >= MIN_WORDS)
    )


def dedup_clean_lyrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate songs by cleaned text and report row counts and label conflicts.

    Keeps the lowest ``song_id``, breaking ties in favour of the non-explicit label. ``n_rows``
    counts the valid rows with that text, and ``conflict`` flags texts that have both labels.
    """
    return corpus.deduplicate(
        corpus.clean_labelled_songs(Tables(spark, sf_dir).spread("songs_raw"))
    )


def etl_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw rows that are kept and those dropped by each preparation rule.

    Returns ``n_rows`` for each of five outcomes, in rule evaluation order: ``null_field``,
    ``unknown_label``, ``too_short``, ``duplicate`` and ``kept``.
    """
    return corpus.count_row_outcomes(Tables(spark, sf_dir).spread("songs_raw"))


def merge_new_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the incremental load into the initial corpus and report each song's merge action.

    The resulting corpus matches a full rebuild. Each text's ``action`` is ``inserted``,
    ``updated`` (a duplicate replaced the stored row) or ``unchanged``.
    """
    tables = Tables(spark, sf_dir)
    raw_df = tables.read("songs_raw")
    corpus_dir = tables.new_output("corpus")
    is_initial_load = col("added_at") < DELIVERY_START
    merge_delivery(spread(raw_df.filter(is_initial_load)), corpus_dir, "first")
    merge_delivery(
        spread(raw_df.filter(~is_initial_load | col("added_at").isNull())),
        corpus_dir,
        "new",
    )
    action = (
        when(col("inserted_in") == "new", "inserted")
        .when(col("updated_in") == "new", "updated")
        .otherwise("unchanged")
    )
    merged_df = corpus_table(spark, corpus_dir).read()
    return merged_df.select("text", "song_id", "label", action.alias("action"))
