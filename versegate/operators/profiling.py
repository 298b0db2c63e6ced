"""Data profiling for raw input and prepared corpora: sizes, class balance and sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from versegate.functions.labels import CLEAN, EXPLICIT, normalize_label
from versegate.functions.text import tokens
from versegate.operators.layout import merge_group_id, count_rows_per_partition
from versegate.operators.ordering import exclusive_running_sum

LENGTH_PERCENTS = (1, 25, 50, 75, 95, 99)
HLL_PRECISION = 15
FREQUENT_TOKEN_MIN_SHARE = 0.002


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, row count and null count, computed in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            count("*").alias("n_rows"),
            count_if(col(f"`{name.replace('`', '``')}`").isNull()).alias("n_null"),
        )
        for position, name in enumerate(df.columns, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_raw_label_values(raw_df: DataFrame) -> DataFrame:
    """Count rows per raw value (``spelling``) of the explicit flag, with its normalized label."""
    counts = raw_df.groupBy(col("explicit").alias("spelling")).agg(
        count("*").alias("n_rows")
    )
    return counts.select(
        "spelling", normalize_label(col("spelling")).alias("label"), "n_rows"
    )


def class_balance(songs: DataFrame) -> DataFrame:
    """Return ``n_songs`` and ``share`` per split and label, with totals under the split ``all``."""
    counts = songs.groupBy("split", "label").count()
    with_totals = (
        counts.withColumn("split", explode(array("split", lit("all"))))
        .repartition("split")
        .groupBy("split", "label")
        .agg(F.sum("count").alias("n_songs"))
    )
    split_size = F.sum("n_songs").over(Window.partitionBy("split"))
    return with_totals.withColumn("share", col("n_songs") / split_size)


def daily_label_counts(raw_df: DataFrame) -> DataFrame:
    """Return class balance and unlabelled counts per ``added_at`` date. Supports streaming."""
    dated = raw_df.filter(col("added_at").isNotNull()).select(
        col("added_at").cast("date").alias("day"),
        normalize_label(col("explicit")).alias("label"),
    )
    daily_counts = dated.groupBy("day").agg(
        count_if(col("label") == EXPLICIT).alias("n_explicit"),
        count_if(col("label") == CLEAN).alias("n_clean"),
        count_if(col("label").isNull()).alias("n_unlabelled"),
    )
    n_labelled = col("n_explicit") + col("n_clean")
    return daily_counts.withColumn(
        "explicit_share", try_divide("n_explicit", n_labelled)
    )


def corpus_sizes(cleaned_df: DataFrame) -> DataFrame:
    """Return exact row and word counts, and HyperLogLog estimates of distinct texts and words.

    Scans the data once and shuffles only sketches. The estimates' standard error is about 0.6%.
    """
    words = cleaned_df.select(xxhash64("text").alias("text_hash"), "text").select(
        "text_hash", posexplode(split("text", " ")).alias("position", "word")
    )
    is_first_word = col("position") == 0
    sketches = words.groupBy(merge_group_id()).agg(
        count_if(is_first_word).alias("n_rows"),
        count("*").alias("n_words"),
        hll_sketch_agg(when(is_first_word, col("text_hash")), HLL_PRECISION).alias(
            "texts"
        ),
        hll_sketch_agg(xxhash64("word"), HLL_PRECISION).alias("words"),
    )
    return sketches.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_words").alias("n_words"),
        hll_sketch_estimate(hll_union_agg("texts")).alias("distinct_texts"),
        hll_sketch_estimate(hll_union_agg("words")).alias("distinct_words"),
    ).fillna(0)


def length_quantiles(
    songs: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTS
) -> DataFrame:
    """Return exact nearest-rank percentiles (above 0) of the token count for each label.

    Songs are first aggregated into a length histogram. With few distinct lengths, it is smaller
    than a quantile sketch, and its partial counts are merged by many tasks, not one per label.
    """
    label_window = Window.partitionBy("label")
    histogram = songs.groupBy("label", size(tokens("text")).alias("n_tokens")).count()
    cumulative = histogram.withColumns(
        {
            "shorter": exclusive_running_sum("count", label_window.orderBy("n_tokens")),
            "n_songs": F.sum("count").over(label_window),
        }
    )

    def is_in_bin(percentile: Column) -> Column:
        scaled_rank_in_bin = col("n_songs") * percentile - 100 * col("shorter")
        return scaled_rank_in_bin.between(1, 100 * col("count"))

    percentile = explode(F.filter(lit(list(percentiles)), is_in_bin)).alias("percent")
    return cumulative.select("label", percentile, "n_songs", "n_tokens")


def frequent_tokens(
    songs: DataFrame, min_share: float = FREQUENT_TOKEN_MIN_SHARE
) -> DataFrame:
    """Return every token with at least ``min_share`` of all occurrences, and none below half that.

    Frequent-items sketches avoid shuffling the vocabulary. They are sized to keep the error in
    ``n_estimate`` below a quarter of ``min_share``, and the cutoff is midway between the bounds.
    """
    max_tracked = math.ceil(20 / min_share)
    n_candidates = math.ceil(2 / min_share)
    words = songs.select(explode(tokens("text")).alias("token"))
    sketches = words.groupBy(merge_group_id()).agg(
        count("*").alias("n_tokens"),
        expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
    )
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {n_candidates})")
    estimates = merged.select("n_tokens", inline(top_k).alias("token", "n_estimate"))
    return estimates.filter(
        col("n_estimate") >= 0.75 * min_share * col("n_tokens")
    ).drop("n_tokens")


def partition_balance(songs: DataFrame) -> DataFrame:
    """Summarize non-empty partition sizes per ``split``; ``skew`` is the max-to-mean ratio."""
    sizes = count_rows_per_partition(songs, ["split"]).groupBy("split")
    return sizes.agg(
        count("*").alias("n_partitions"),
        F.sum("n_rows").alias("n_rows"),
        F.max("n_rows").alias("n_largest"),
        (F.max("n_rows") / avg("n_rows")).alias("skew"),
    )


def vector_coverage(songs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count total and distinct tokens per ``split`` and ``label``, and how many have a vector.

    Tokens are aggregated before the join so that frequent words cannot skew it.
    """
    occurrences = songs.select("split", "label", explode(tokens("text")).alias("token"))
    known_tokens = vectors.select("token", lit(True).alias("is_known"))
    totals = (
        occurrences.groupBy("split", "label", "token")
        .count()
        .join(known_tokens, "token", "left")
        .groupBy("split", "label")
        .agg(
            F.sum("count").alias("n_tokens"),
            F.sum(when(col("is_known"), col("count")).otherwise(0)).alias("n_known"),
            count("*").alias("n_distinct"),
            count("is_known").alias("n_distinct_known"),
        )
    )
    return totals.withColumn("coverage", col("n_known") / col("n_tokens"))
