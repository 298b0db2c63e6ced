"""Term counts, vocabularies and TF-IDF, keyed by the term string for readability.

Vocabularies grow with the corpus, so they stay in DataFrames and are never collected.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from versegate.functions.text import is_one_of, tokens, remove_words
from versegate.operators.layout import skew_aware_left_join, with_column_computed_once
from versegate.operators.ordering import with_running_totals
from versegate.sources.tables import collect_bounded

MIN_OCCURRENCES = 10
MIN_DOCUMENT_FREQUENCY = 5
MAX_STOP_WORDS = 100_000


def stop_list(stop_words: DataFrame) -> list[str]:
    """Collect the ``word`` column as a sorted list of distinct, lowercase stop words."""
    words = collect_bounded(
        stop_words.select(lower("word")).dropna(), MAX_STOP_WORDS, "stop words"
    )
    return sorted(set(words.column(0).to_pylist()))


def with_terms(songs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Replace ``text`` with ``terms``, its tokens with stop words removed."""
    tokenized = songs.withColumn("terms", tokens("text")).drop("text")
    return tokenized.withColumn("terms", remove_words("terms", stop_words))


def term_counts(songs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per song and distinct ``term`` with its frequency ``tf``, dropping ``text``.

    Counts come from run-length encoding each song's sorted terms, which avoids a shuffle.
    """
    sorted_terms = col("_ordered")
    run_starts = col("_starts")
    start_markers = transform(
        sorted_terms,
        lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
    )
    tokenized = with_column_computed_once(
        with_terms(songs, stop_words), "_ordered", sort_array("terms")
    )
    tokenized = with_column_computed_once(
        tokenized, "_starts", array_compact(start_markers)
    )
    runs = transform(
        run_starts,
        lambda start, i: struct(
            get(sorted_terms, start).alias("term"),
            (coalesce(get(run_starts, i + 1), size(sorted_terms)) - start)
            .cast("long")
            .alias("tf"),
        ),
    )
    return tokenized.select(*songs.drop("text").columns, inline(runs))


def count_token_occurrences(songs: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` of each ``token`` in the corpus."""
    words = songs.select(explode(tokens("text")).alias("token"))
    return words.groupBy("token").agg(count("*").alias("n"))


def build_vocabulary(
    songs: DataFrame,
    stop_words: Collection[str],
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return frequent terms and their counts, indexed from 0 by descending count, then by term."""
    all_and_distinct = posexplode(array("tokens", array_distinct("tokens")))
    frequent_terms = (
        songs.select(tokens("text").alias("tokens"))
        .select(all_and_distinct.alias("once_per_song", "tokens"))
        .select("once_per_song", explode("tokens").alias("term"))
        .filter(~is_one_of("term", stop_words))
        .groupBy("term")
        .agg(
            count_if(col("once_per_song") == 0).alias("n_occurrences"),
            count_if(col("once_per_song") == 1).alias("n_songs"),
        )
        .filter(col("n_occurrences") >= min_occurrences)
    )
    order_by = [desc("n_occurrences"), asc("term")]
    ranked = with_running_totals(frequent_terms, [], order_by, rank=lit(1))
    return ranked.select(*frequent_terms.columns, (col("rank") - 1).alias("term_index"))


def document_frequencies(songs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the document frequency ``df`` of each ``term``: the number of songs containing it."""
    song_terms = songs.select(explode(array_distinct(tokens("text"))).alias("term"))
    content_words = song_terms.filter(~is_one_of("term", stop_words))
    return content_words.groupBy("term").agg(count("*").alias("df"))


def inverse_document_frequencies(
    songs: DataFrame, stop_words: Collection[str], min_df: int = MIN_DOCUMENT_FREQUENCY
) -> DataFrame:
    """Return ``df`` and ``idf`` per term: ln((n_songs + 1) / (df + 1)), or 0 below ``min_df``."""
    n_songs = songs.agg(count("*")).scalar()
    doc_freq = col("df")
    idf = when(doc_freq >= min_df, log((n_songs + 1) / (doc_freq + 1))).otherwise(0.0)
    return document_frequencies(songs, stop_words).withColumn("idf", idf)


def weigh_terms(
    songs: DataFrame, idf: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return ``tf``, ``df`` and ``tfidf`` per song and term, using a previously fitted IDF table."""
    counts = term_counts(songs.select("song_id", "text"), stop_words)
    weighted = skew_aware_left_join(counts, idf, "term").fillna(0, ["df", "idf"])
    tfidf = col("tf") * col("idf")
    return weighted.select("song_id", "term", "tf", "df", tfidf.alias("tfidf"))
