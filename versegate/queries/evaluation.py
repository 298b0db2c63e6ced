"""Queries that evaluate the stored predictions of previous model runs."""

from pyspark.sql import DataFrame, SparkSession

from versegate.operators import evaluation, roc
from versegate.operators.evaluation import decided, outcome_counts
from versegate.plans.reporting import export_previews, publish_metrics
from versegate.queries.tables import Tables

_MODEL_GROUP_KEY = ["model"]


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four cells of each model's confusion matrix.

    Returns ``n_rows`` per ``model``, ``label`` and ``prediction``, including zero counts.
    """
    counts = outcome_counts(
        Tables(spark, sf_dir).read("run_predictions"), _MODEL_GROUP_KEY
    )
    return evaluation.build_classification_report(counts, _MODEL_GROUP_KEY)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with averages.

    Each model has four values of ``line``: Clean, Explicit, macro avg and weighted avg. A metric
    with a zero denominator is 0.
    """
    counts = outcome_counts(
        decided(Tables(spark, sf_dir).read("run_predictions")), _MODEL_GROUP_KEY
    )
    return evaluation.class_report(counts, _MODEL_GROUP_KEY)


def auc_roc_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, giving half credit to tied scores.

    ``n_positive`` and ``n_negative`` count the labelled rows with a finite score. ``auc_roc`` is
    null unless both classes are present.
    """
    return roc.exact_auc(
        Tables(spark, sf_dir).read("run_predictions"), _MODEL_GROUP_KEY
    )


def auc_roc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC using sketches, for tables too large to sort.

    The schema matches ``auc_roc_exact``. Counts are exact, and the AUC is accurate to within 0.003.
    """
    return roc.approximate_auc(
        Tables(spark, sf_dir).read("run_predictions"), _MODEL_GROUP_KEY
    )


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, for choosing an operating threshold.

    Each distinct score is a ``threshold``, numbered by ``point`` in descending order. ``tp`` and
    ``fp`` count the rows scoring at or above it; ``tpr`` and ``fpr`` are the corresponding rates.
    """
    return roc.roc_points(
        Tables(spark, sf_dir).read("run_predictions"), _MODEL_GROUP_KEY
    )


def best_f1_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the decision threshold that maximises each model's explicit-class F1.

    Returns one row per model with scores: ``threshold``, its confusion counts and ``f1_explicit``.
    """
    return roc.best_thresholds(
        Tables(spark, sf_dir).read("run_predictions"), _MODEL_GROUP_KEY
    )


def accuracy_by_lyric_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare model accuracy on lyrics within and over the 512-token input limit.

    Returns ``n_correct``, ``n_rows`` and ``accuracy`` per ``model`` and ``length_band``. Songs
    missing from the corpus fall in the ``unknown`` band.
    """
    tables = Tables(spark, sf_dir)
    return evaluation.accuracy_by_length(
        tables.read("run_predictions"), tables.prepared_songs()
    )


def write_metrics_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each model's summary metrics as a JSON document, and read the documents back.

    Metrics are rounded to four decimal places. A model with fewer than two valid rows has no
    metrics and is marked ``evaluation_skipped``.
    """
    tables = Tables(spark, sf_dir)
    return publish_metrics(
        spark, tables.path("run_predictions"), tables.new_output("metrics")
    )


def prediction_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a small JSON preview of each model's predictions, and read its first line back.

    Each preview contains the model's first ``n_lines`` rows ordered by song ID, up to 1,000.
    """
    tables = Tables(spark, sf_dir)
    return export_previews(
        spark, tables.path("run_predictions"), tables.new_output("previews")
    )
