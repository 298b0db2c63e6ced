"""ROC curves, AUC and threshold selection, overall or per group. Explicit is the positive class.

Tied scores are aggregated before the shuffle, and no single task sorts an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from versegate.functions.labels import CLEAN, EXPLICIT, is_valid_label
from versegate.functions.metrics import OUTCOMES, class_measures
from versegate.functions.vectors import is_finite
from versegate.operators.layout import merge_group_id
from versegate.operators.ordering import (
    SLICE,
    top_n_per_group,
    with_sorted_slices,
    exclusive_running_sum,
    with_running_totals,
)

AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 2000

_CLASS_COUNTS = ("n_positive", "n_negative")


def valid_score() -> Column:
    """Return the score if it is finite and the label is valid, otherwise null.

    Nulling rather than filtering preserves groups that have no valid rows.
    """
    return when(is_valid_label("label") & is_finite(col("score")), col("score")).alias(
        "score"
    )


def exact_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked (explicit, clean) pairs; ties count half."""
    return area_under_curve(_count_classes_per_score(predictions, by), by)


def area_under_curve(
    score_counts: DataFrame, by: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the per-score ``n_positive``, ``n_negative`` and ``extra_cols``, and add ``auc_roc``.

    Concordant pairs are counted within each slice of the sorted scores. Pairs that span slices
    are derived from the slice totals alone.
    """
    sliced = with_sorted_slices(score_counts, by, [col("score")])
    slice_totals = _merge_sorted_parts(
        _with_tied_pairs(sliced), [SLICE, *by], "score", extra_cols
    )
    return _with_auc(_merge_sorted_parts(slice_totals, by, SLICE, extra_cols))


def approximate_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the AUC to within 0.003, shuffling quantile sketches instead of scores.

    Each class is split into a bounded number of buckets, each summarized by evenly spaced
    quantiles weighted by the bucket size. The resulting CDF differs from the true one by at most
    half a quantile step plus the sketch error. The AUC error is bounded by the sum of the two
    classes' CDF errors, regardless of ties.
    """
    midpoints = ", ".join(
        f"{(step + 0.5) / AUC_QUANTILES}D" for step in range(AUC_QUANTILES)
    )
    quantiles = percentile_approx(
        "score", expr(f"array({midpoints})"), AUC_SKETCH_ACCURACY
    )
    is_positive = col("label").eqNullSafe(EXPLICIT).alias("positive")
    score_counts = (
        predictions.select(
            *by, is_positive, valid_score(), merge_group_id().alias("part")
        )
        .groupBy(*by, "positive", "part")
        .agg(count("score").alias("n"), quantiles.alias("quantiles"))
        .select(*by, "positive", "n", explode_outer("quantiles").alias("score"))
        .groupBy(*by, "score")
        .agg(
            expr("sum(if(positive, n, 0)) AS n_positive"),
            expr("sum(if(positive, 0, n)) AS n_negative"),
        )
    )
    totals = _with_auc(_merge_sorted_parts(_with_tied_pairs(score_counts), by, "score"))
    return totals.withColumns(
        {c: expr(f"{c} div {AUC_QUANTILES}") for c in _CLASS_COUNTS}
    )


def roc_points(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return TPR and FPR at each distinct score, with ``point`` numbered by descending score."""
    return _outcomes_per_threshold(predictions, by).select(
        *by,
        "point",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
    )


def best_thresholds(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the inclusive ``threshold`` that maximizes ``f1_explicit``, with its confusion counts.

    Ties go to the highest threshold because it flags the fewest songs.
    """
    candidates = (
        _outcomes_per_threshold(predictions, by)
        .withColumns({"fn": expr("tp_total - tp"), "tn": expr("fp_total - fp")})
        .withColumn("f1_explicit", expr(class_measures(EXPLICIT)["f1"]))
    )
    best = top_n_per_group(candidates, by, [desc("f1_explicit"), desc("threshold")], 1)
    return best.select(*by, "threshold", *OUTCOMES, "f1_explicit")


def _outcomes_per_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    score_counts = _count_classes_per_score(predictions, by).filter(
        col("score").isNotNull()
    )
    increments = {"point": lit(1), "tp": col("n_positive"), "fp": col("n_negative")}
    cumulative = with_running_totals(score_counts, by, [desc("score")], **increments)
    return cumulative.withColumnRenamed("score", "threshold")


def _count_classes_per_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    has_score = col("score").isNotNull()
    scores = predictions.select(*by, "label", valid_score())
    return scores.groupBy(*by, "score").agg(
        count_if(has_score & (col("label") == EXPLICIT)).alias("n_positive"),
        count_if(has_score & (col("label") == CLEAN)).alias("n_negative"),
    )


def _with_tied_pairs(score_counts: DataFrame) -> DataFrame:
    """Initialize ``wins`` to half the tied pairs. Uses doubles, as pair counts can exceed 2^63."""
    return score_counts.withColumn("wins", expr("n_positive * (n_negative / 2)"))


def _merge_sorted_parts(
    partials: DataFrame,
    keys: Sequence[str],
    order_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge counts of disjoint score ranges; positives outrank all negatives in lower ranges."""
    negatives_below = exclusive_running_sum(
        expr("double(n_negative)"), Window.partitionBy(*keys).orderBy(order_col)
    )
    wins = col("wins") + col("n_positive") * negatives_below
    sums = (
        expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in (*extra_cols, *_CLASS_COUNTS, "wins")
    )
    return partials.withColumn("wins", wins).groupBy(*keys).agg(*sums)


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = expr("double(n_positive) * n_negative")
    return totals.withColumn("auc_roc", try_divide("wins", n_pairs)).drop("wins")
