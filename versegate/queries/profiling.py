"""Profiling queries for raw and prepared data: sizes, nulls, class balance and frequent terms."""

from pyspark.sql import DataFrame, SparkSession

from versegate.functions.text import is_one_of
from versegate.operators import corpus, profiling
from versegate.operators.sampling import union_splits
from versegate.queries.tables import Tables


def profile_raw_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and nulls in each column of the raw table.

    Returns one row per ``column_name`` with its ``position``, ``n_rows`` and ``n_null``. Blank
    strings do not count as null.
    """
    return profiling.null_profile(Tables(spark, sf_dir).read("songs_raw"))


def normalize_label_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each raw value of the explicit flag with its normalized label and row count.

    Returns one row per raw ``spelling``, including null. A null ``label`` marks an invalid flag,
    whose rows are dropped during preparation.
    """
    return profiling.count_raw_label_values(Tables(spark, sf_dir).read("songs_raw"))


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the class distribution of the train table, the test table and both combined.

    Returns ``n_songs`` per ``split`` (train, test or all) and ``label``, with the label's ``share``
    of that split.
    """
    return profiling.class_balance(Tables(spark, sf_dir).prepared_songs())


def label_distribution_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each artist's valid lyrics and compute the share that is explicit.

    Returns one row per raw ``artist`` value with ``n_rows`` (all rows), ``n_texts`` (distinct valid
    texts), ``n_explicit`` (those flagged explicit at least once) and ``explicit_share``.
    """
    return corpus.count_texts_by_artist(Tables(spark, sf_dir).spread("songs_raw"))


def approx_corpus_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct lyrics and words in the raw table to size downstream jobs.

    Returns one row covering songs with at least five words after cleaning. ``n_rows`` and
    ``n_words`` are exact; ``distinct_texts`` and ``distinct_words`` are sketch estimates, typically
    within 1%.
    """
    return profiling.corpus_sizes(
        corpus.clean_songs(Tables(spark, sf_dir).spread("songs_raw"))
    )


def approx_token_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lyric length quantiles per class to assess the five-word minimum and 512-token limit.

    Returns ``n_tokens`` per ``label`` at percentiles 1, 25, 50, 75, 95 and 99 (``percent``), with
    the class size in ``n_songs``.
    """
    return profiling.length_quantiles(Tables(spark, sf_dir).spread("train_lyrics"))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tokens frequent enough to dominate mean-pooled vectors and flag the stop words.

    Includes every ``token`` that makes up at least 0.2% of the training tokens and none below 0.1%,
    with its approximate count ``n_estimate`` and ``is_stop_word``.
    """
    tables = Tables(spark, sf_dir)
    frequent_tokens_df = profiling.frequent_tokens(tables.spread("train_lyrics"))
    return frequent_tokens_df.withColumn(
        "is_stop_word", is_one_of("token", tables.stop_list())
    )


def partition_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure partition skew in the train and test tables as a job reads them.

    Returns one row per ``split`` with ``n_partitions``, ``n_rows``, ``n_largest`` (rows in the
    largest partition) and ``skew`` (largest divided by mean). Results depend on the file layout and
    the cluster.
    """
    return profiling.partition_balance(
        union_splits(*Tables(spark, sf_dir).corpus.read(spark))
    )


def token_vector_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the share of each class's tokens that have a frozen vector available for pooling.

    Returns one row per ``split`` and ``label``. ``coverage`` is ``n_known`` / ``n_tokens``, counted
    over token occurrences; ``n_distinct_known`` and ``n_distinct`` count distinct tokens.
    """
    tables = Tables(spark, sf_dir)
    songs_df = union_splits(tables.spread("train_lyrics"), tables.spread("test_lyrics"))
    return profiling.vector_coverage(songs_df, tables.read("token_vectors"))
