"""Classification metrics for (``label``, ``prediction``) rows, overall or per group.

Rows are not deduplicated. Metrics derive from per-group confusion counts, computed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from versegate.functions import metrics
from versegate.functions.labels import CLASS_NAMES, EXPLICIT, is_valid_label
from versegate.functions.metrics import (
    OUTCOMES,
    QUALITY_METRICS,
    as_columns,
    as_structs,
)
from versegate.functions.text import MODEL_INPUT_TOKENS, tokens
from versegate.operators.roc import area_under_curve, valid_score

SWEEP_PERCENTS = tuple(range(5, 100, 5))


def decided(predictions: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return predictions.filter(is_valid_label("label") & is_valid_label("prediction"))


def outcome_counts(
    predictions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports streaming DataFrames."""
    count_exprs = (
        F.expr(f"{expr} AS {name}") for name, expr in metrics.count_outcomes().items()
    )
    return predictions.groupBy(*by).agg(*count_exprs)


def with_measures(counts: DataFrame, *names: str) -> DataFrame:
    """Add summary metrics, such as ``accuracy``, to confusion counts. An absent class scores 0."""
    metric_exprs = metrics.summary_metrics(null_if_absent=False)
    return counts.withColumns(as_columns({name: metric_exprs[name] for name in names}))


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to (``label``, ``prediction``, ``n_rows``), including zeros."""
    cells = (
        {"label": str(label), "prediction": str(prediction), "n_rows": name}
        for name, (label, prediction) in OUTCOMES.items()
    )
    return counts.select(*by, inline(as_structs(cells)))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    report_lines = {
        **{name: metrics.class_measures(label) for label, name in CLASS_NAMES.items()},
        "macro avg": metrics.macro_metrics(),
        "weighted avg": metrics.weighted_metrics(),
    }
    rows = (
        {"line": f"'{line}'", **metric_exprs}
        for line, metric_exprs in report_lines.items()
    )
    return counts.select(*by, inline(as_structs(rows)))


def quality_summary(
    predictions: DataFrame, by: Sequence[str] = (), null_if_absent: bool = True
) -> DataFrame:
    """Compute ``n_rows``, confusion counts and all quality metrics, including AUC, per group."""
    per_score = outcome_counts(predictions, [*by, valid_score()]).selectExpr(
        "*",
        "if(score IS NULL, 0, tp + fn) AS n_positive",
        "if(score IS NULL, 0, tn + fp) AS n_negative",
    )
    metric_exprs = {"n_rows": metrics.N_ROWS, **metrics.summary_metrics(null_if_absent)}
    summary = area_under_curve(per_score, by, tuple(OUTCOMES)).withColumns(
        as_columns(metric_exprs)
    )
    return summary.select(*by, "n_rows", *OUTCOMES, *QUALITY_METRICS)


def format_for_publication(summary: DataFrame) -> DataFrame:
    """Format a quality summary for the published metrics documents."""
    return summary.drop(*OUTCOMES).withColumns(as_columns(metrics.published_metrics()))


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute confusion counts and explicit-class metrics at each threshold in a single scan.

    Rows are binned by label and number of thresholds met; later steps use only this histogram.
    """
    percents = sorted(percents)
    thresholds_met = " + ".join(
        f"int(score >= {percent / 100}D)" for percent in percents
    )
    bins = scored.groupBy("label", F.expr(thresholds_met).alias("reached")).count()
    histogram = bins.filter(is_valid_label("label")).agg(
        collect_list(struct("*")).alias("levels")
    )
    thresholds = histogram.select(
        "levels", posexplode(lit(percents)).alias("step", "percent")
    )
    count_exprs = (
        f"aggregate(levels, 0L, (n, level) -> n + if(level.label = {label}"
        f" AND int(level.reached > step) = {prediction}, level.count, 0)) AS {name}"
        for name, (label, prediction) in OUTCOMES.items()
    )
    metric_exprs = metrics.class_measures(EXPLICIT)
    return thresholds.selectExpr("percent", *count_exprs).withColumns(
        as_columns(
            {f"{name}_explicit": metric_exprs[name] for name in metrics.CLASS_METRICS}
        )
    )


def accuracy_by_length(
    predictions: DataFrame, songs: DataFrame, limit: int = MODEL_INPUT_TOKENS
) -> DataFrame:
    """Compute accuracy per ``model`` for songs over and within a token limit, and unknown songs.

    Predictions are pre-aggregated by song and model so that hot song ids cannot skew the join.
    """
    # Cheap pre-check: a text with more than `limit` tokens has more than 2 * `limit` bytes.
    is_long = (octet_length("text") > 2 * limit) & (size(tokens("text")) > limit)
    band = when(is_long, f"over_{limit}").otherwise(f"up_to_{limit}")
    per_song = outcome_counts(decided(predictions), ["song_id", "model"])
    return (
        per_song.join(
            songs.select("song_id", band.alias("length_band")), "song_id", "left"
        )
        .fillna("unknown", ["length_band"])
        .groupBy("model", "length_band")
        .agg(
            F.expr(f"sum({metrics.N_ROWS}) AS n_rows"),
            F.expr("sum(tp + tn) AS n_correct"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_rows"))
    )
