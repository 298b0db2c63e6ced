"""Tokenization, vocabulary and TF-IDF feature queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, inline, size

from versegate.functions.text import (
    MODEL_INPUT_TOKENS,
    split_on_whitespace,
    tokens,
    remove_words,
)
from versegate.functions.vectors import sparse_entries
from versegate.models.tfidf import HashedTfidf, hash_term_counts
from versegate.operators import terms
from versegate.operators.sampling import union_splits
from versegate.queries.tables import Tables


def tokenize_lyrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase the raw lyrics and split them on each whitespace character.

    ``tokens`` matches the output of MLlib's tokenizer on the uncleaned text, including empty
    tokens. Null text returns null.
    """
    raw_df = Tables(spark, sf_dir).spread("songs_raw")
    return raw_df.select("song_id", split_on_whitespace(col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove English stop words from each training song's tokens.

    ``terms`` preserves token order and duplicates; ``n_removed`` counts the removed tokens.
    """
    tables = Tables(spark, sf_dir)
    songs_df = tables.spread("train_lyrics").withColumn("tokens", tokens("text"))
    return songs_df.withColumn(
        "terms", remove_words("tokens", tables.stop_list())
    ).select("song_id", "terms", (size("tokens") - size("terms")).alias("n_removed"))


def truncate_model_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate each test song to the 512-token model input limit.

    Returns the ``model_input``, the original token count ``n_tokens`` and a ``truncated`` flag.
    """
    songs_df = (
        Tables(spark, sf_dir).spread("test_lyrics").withColumn("tokens", tokens("text"))
    )
    return songs_df.select(
        "song_id",
        array_join(F.slice("tokens", 1, MODEL_INPUT_TOKENS), " ").alias("model_input"),
        size("tokens").alias("n_tokens"),
        (size("tokens") > MODEL_INPUT_TOKENS).alias("truncated"),
    )


def word_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an indexed vocabulary of the terms frequent enough to get a word vector.

    Returns each ``term`` with at least ten ``n_occurrences`` in the training songs, its document
    frequency ``n_songs`` and a 0-based ``term_index`` in descending order of occurrences.
    """
    tables = Tables(spark, sf_dir)
    return terms.build_vocabulary(tables.spread("train_lyrics"), tables.stop_list())


def term_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each training term.

    ``df`` counts the songs that contain the ``term``. ``idf`` is ln((songs + 1) / (df + 1)), or 0
    for terms in fewer than five songs.
    """
    tables = Tables(spark, sf_dir)
    return terms.inverse_document_frequencies(
        tables.spread("train_lyrics"), tables.stop_list()
    )


def tfidf_by_term(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute unhashed TF-IDF weights for the test songs, with IDF fitted on the training songs.

    Returns one row per song and ``term`` with the term frequency ``tf``, the training ``df`` and
    ``tfidf``. Rare and unseen terms are kept with weight 0.
    """
    tables = Tables(spark, sf_dir)
    stop_words = tables.stop_list()
    idf_df = terms.inverse_document_frequencies(
        tables.spread("train_lyrics"), stop_words
    )
    return terms.weigh_terms(tables.spread("test_lyrics"), idf_df, stop_words)


def hashed_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each training song's terms in 20,000 hash buckets, without building a vocabulary.

    Returns ``n_terms`` per song and non-empty ``bucket``. Buckets match MLlib's ``HashingTF``.
    """
    tables = Tables(spark, sf_dir)
    counts_df = hash_term_counts(tables.spread("train_lyrics"), tables.stop_list())
    entries_df = counts_df.select(
        "song_id", inline(sparse_entries("counts")).alias("bucket", "n")
    )
    return entries_df.select(
        "song_id", "bucket", col("n").cast("bigint").alias("n_terms")
    )


def hashed_tfidf_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sparse TF-IDF features shared by the classical classifiers, for both splits.

    Returns each song's non-zero ``buckets`` in ascending order with their ``weights``. IDF is
    fitted on the training songs only.
    """
    tables = Tables(spark, sf_dir)
    train_df = tables.spread("train_lyrics")
    stop_words = tables.stop_list()
    encoder = HashedTfidf.fit(hash_term_counts(train_df, stop_words), stop_words)
    features_df = encoder.features(union_splits(train_df, tables.spread("test_lyrics")))
    nonzero_entries = F.filter(
        sparse_entries("features"), lambda entry: entry["values"] != 0
    )
    return features_df.withColumn("entries", nonzero_entries).selectExpr(
        "split",
        "song_id",
        "label",
        "entries.indices AS buckets",
        "entries.values AS weights",
    )
