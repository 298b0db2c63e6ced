"""Build a cleaned, labelled and deduplicated corpus from raw songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    try_divide,
    when,
)

from versegate.functions.hashing import text_digest
from versegate.functions.labels import CLEAN, EXPLICIT, normalize_label
from versegate.functions.text import (
    MIN_WORDS,
    has_min_words,
    normalize_words,
    remove_section_tags,
    remove_urls,
)
from versegate.operators.layout import with_column_computed_once
from versegate.sources.tables import select_case_insensitive

# Reasons for rejecting a row during preparation, in order of precedence.
REJECTION_REASONS = ("null_field", "unknown_label", "too_short")


def select_required_columns(raw: DataFrame) -> DataFrame:
    """Select ``song_id``, ``text`` and ``explicit`` from a raw table, ignoring column name case.

    ``song_id`` is null if the column is missing or the value cannot be cast to bigint.
    """
    songs = select_case_insensitive(
        raw, required=("text", "explicit"), optional=("song_id",)
    )
    return songs.withColumn("song_id", col("song_id").try_cast("bigint"))


def select_song_columns(prepared: DataFrame) -> DataFrame:
    """Select ``song_id`` (null if missing), ``text`` and ``label`` from a prepared table."""
    songs = select_case_insensitive(
        prepared, required=("text", "label"), optional=("song_id",)
    )
    return songs.selectExpr("bigint(song_id) AS song_id", "text", "int(label) AS label")


def with_clean_text(df: DataFrame) -> DataFrame:
    """Lowercase ``text`` and strip section tags, URLs and symbols.

    Nulls become empty strings. Each step is a separate projection, so it runs once per row.
    """
    text = col("text")
    stripped = (
        df.withColumn("text", lower(coalesce(text, lit(""))))
        .withColumn("text", remove_section_tags(text))
        .withColumn("text", remove_urls(text))
    )
    return with_column_computed_once(stripped, "text", normalize_words(text))


def clean_songs(raw: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``song_id``, cleaned ``text`` and ``label`` (null if invalid); drop short songs."""
    songs = raw.select(
        "song_id", "text", normalize_label(col("explicit")).alias("label")
    )
    cleaned = with_clean_text(songs.filter(col("text").isNotNull()))
    return cleaned.filter(has_min_words(col("text"), min_words))


def with_status(raw: DataFrame) -> DataFrame:
    """Like ``clean_songs``, but keep all rows; ``status`` is ``no_text``, ``too_short`` or null."""
    text = col("text")
    label = normalize_label(col("explicit")).alias("label")
    songs = raw.select(
        "song_id", "text", label, when(text.isNull(), "no_text").alias("status")
    )
    status = coalesce("status", when(~has_min_words(text), "too_short"))
    return with_clean_text(songs).withColumn("status", status)


def clean_labelled_songs(raw: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Clean songs and keep those with a valid label."""
    labelled = raw.filter(col("explicit").isNotNull())
    return clean_songs(labelled, min_words).filter(col("label").isNotNull())


def deduplicate(songs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the smallest (``song_id``, ``label``) with null ids last.

    ``n_rows`` counts the rows per text and ``conflict`` marks conflicting labels. All
    aggregates are numeric, so partial hash aggregation combines duplicates before the shuffle,
    even for heavily skewed texts.
    """
    grouped = songs.groupBy("text").agg(
        F.min("song_id").alias("song_id"),
        F.min(when(col("label") == CLEAN, col("song_id"))).alias("first_clean_id"),
        count_if(col("label") == CLEAN).alias("n_clean"),
        count("*").alias("n_rows"),
    )
    has_clean = col("n_clean") > 0
    first_is_clean = has_clean & col("first_clean_id").eqNullSafe(col("song_id"))
    return grouped.select(
        "text",
        "song_id",
        when(first_is_clean, CLEAN).otherwise(EXPLICIT).alias("label"),
        "n_rows",
        (has_clean & (col("n_clean") < col("n_rows"))).alias("conflict"),
    )


def build_corpus(raw: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``text``, ``song_id`` and ``label`` for each distinct valid text in a raw table."""
    songs = clean_labelled_songs(select_required_columns(raw), min_words)
    return deduplicate(songs).select("text", "song_id", "label")


def count_row_outcomes(raw: DataFrame) -> DataFrame:
    """Count rows per ``outcome``: the first matching rejection reason, duplicate or kept."""
    groups = (
        _with_rejection_reason(raw)
        .groupBy("rejection", "digest")
        .agg(count("*").alias("n"))
    )
    is_valid = col("rejection").isNull()
    totals = groups.agg(
        *(
            _sum_if(col("rejection") == reason, col("n")).alias(reason)
            for reason in REJECTION_REASONS
        ),
        _sum_if(is_valid, col("n") - 1).alias("duplicate"),
        count_if(is_valid).alias("kept"),
    )
    return totals.unpivot([], totals.columns, "outcome", "n_rows")


def count_texts_by_artist(raw: DataFrame) -> DataFrame:
    """Count rows, distinct valid texts and texts labelled explicit at least once, per artist."""
    texts = (
        _with_rejection_reason(raw)
        .groupBy("artist", "digest")
        .agg(count("*").alias("n"), F.max("label").alias("label"))
    )
    is_valid = col("digest").isNotNull()
    artists = texts.groupBy("artist").agg(
        F.sum("n").alias("n_rows"),
        count_if(is_valid).alias("n_texts"),
        count_if(is_valid & (col("label") == EXPLICIT)).alias("n_explicit"),
    )
    return artists.withColumn("explicit_share", try_divide("n_explicit", "n_texts"))


def _with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add ``label``, plus a ``rejection`` for invalid rows or a text ``digest`` for valid ones."""
    labelled = raw.withColumns(
        {
            "label": normalize_label(col("explicit")),
            "has_null": col("text").isNull() | col("explicit").isNull(),
        }
    )
    conditions = (col("has_null"), col("label").isNull(), ~has_min_words(col("text")))
    rejection = coalesce(
        *(when(cond, reason) for cond, reason in zip(conditions, REJECTION_REASONS))
    )
    digest = when(col("rejection").isNull(), text_digest("text"))
    return (
        with_clean_text(labelled)
        .withColumn("rejection", rejection)
        .withColumn("digest", digest)
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))
