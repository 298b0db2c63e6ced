"""Deterministic split and sampling queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from versegate.operators import sampling
from versegate.queries.tables import Tables

TARGET_SIZES = (100, 10_000, 100_000)
SAMPLE_FRACTIONS = {"train_lyrics": sampling.SMALL_SAMPLE_FRACTION, "test_lyrics": None}


def split_by_text_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the prepared songs 80/20, keeping assignments stable as the corpus grows.

    Each song's new ``split`` is derived from the MD5 hash of its text, so duplicate texts never
    appear in both train and test.
    """
    songs_df = sampling.with_split(Tables(spark, sf_dir).prepared_songs())
    return songs_df.select("song_id", "label", "split")


def sample_to_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw stratified samples of the training songs at three target sizes for faster experiments.

    Returns one row per ``target`` and sampled song. A target above the row count keeps every song.
    """
    train_df = Tables(spark, sf_dir).read("train_lyrics").select("song_id", "label")
    samples = (
        sampling.sample_to_size(train_df, size).select(
            lit(size).cast("long").alias("target"), "*"
        )
        for size in TARGET_SIZES
    )
    return reduce(DataFrame.unionByName, samples)


def sample_by_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a fixed fraction of each training class and keep the full test table.

    Returns the selected songs with their ``split`` and ``label``.
    """
    tables = Tables(spark, sf_dir)
    samples = (
        sampling.stratified_sample(tables.read(name), frac)
        for name, frac in SAMPLE_FRACTIONS.items()
    )
    return sampling.union_splits(*samples).select("split", "song_id", "label")


def limit_trial_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a deterministic sample of 1,000 test songs for models too costly to run on all rows.

    Returns the songs with the lowest MD5 text hashes and their ``position`` in hash order.
    """
    sample_df = sampling.sample_for_smoke_test(
        Tables(spark, sf_dir).read("test_lyrics")
    )
    return sample_df.select("song_id", "position", "text", "label")
