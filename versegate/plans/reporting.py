"""Jobs that publish and compare results across models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, from_json, size

from versegate.operators import evaluation, experiments, roc
from versegate.operators.layout import cached
from versegate.operators.ordering import top_n_per_group
from versegate.plans.inference import PREVIEW_LINES
from versegate.sources import documents
from versegate.sources.tables import read_table, store
from versegate.sources.workspace import job_scratch

log = logging.getLogger(__name__)

PREVIEW_FIELDS = ("song_id", "label", "prediction", "score")


def publish_metrics(
    spark: SparkSession, predictions_path: str, output_dir: str
) -> DataFrame:
    """Write one metrics document per model in a predictions table and return them as stored."""
    summary = evaluation.quality_summary(read_table(spark, predictions_path), ["model"])
    return documents.write_model_documents(
        evaluation.format_for_publication(summary), output_dir
    )


def store_evaluation(
    spark: SparkSession, predictions_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``confusion``, ``report``, ``roc`` and ``thresholds`` tables in ``output_dir``.

    Each table covers every model in the predictions table. Returns the per-class report.
    """
    predictions = read_table(spark, predictions_path)
    group_cols = ["model"]
    with job_scratch(spark, "evaluation") as scratch_dir:
        counts = store(
            evaluation.outcome_counts(predictions, group_cols), f"{scratch_dir}/counts"
        )
        store(
            evaluation.build_classification_report(counts, group_cols),
            f"{output_dir}/confusion",
        )
        store(roc.roc_points(predictions, group_cols), f"{output_dir}/roc")
        store(roc.best_thresholds(predictions, group_cols), f"{output_dir}/thresholds")
        return store(
            evaluation.class_report(counts, group_cols), f"{output_dir}/report"
        )


def export_previews(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    n_lines: int = PREVIEW_LINES,
) -> DataFrame:
    """Write a JSON Lines preview per model; return each file's line count and first record."""
    predictions = read_table(spark, predictions_path).select("model", *PREVIEW_FIELDS)
    order_by = [asc_nulls_last(name) for name in PREVIEW_FIELDS]
    previews = top_n_per_group(predictions, ["model"], order_by, n_lines)
    documents.write_model_previews(previews, output_dir, PREVIEW_FIELDS)

    first_record = from_json("first_line", predictions.drop("model").schema)
    stored = documents.read_model_previews(
        predictions.select("model").distinct(), output_dir
    )
    return stored.withColumn("first", first_record).select(
        "model", "n_lines", "first.*"
    )


def compare_experiments(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``comparison`` in ``output_dir`` with each experiment's best model, and return it.

    Experiments without readable metrics are listed in ``unreadable`` and do not fail the job.
    """
    with (
        job_scratch(files.sparkSession, "report"),
        cached(
            experiments.parse_metrics_folders(files, experiments.COMPARED_FIELDS)
        ) as folders,
    ):
        comparison = store(
            experiments.select_best_per_folder(folders), f"{output_dir}/comparison"
        )
        unreadable = folders.filter(size("records") == 0).drop("records")
        n_unreadable = store(unreadable, f"{output_dir}/unreadable").count()
    if n_unreadable:
        log.warning(
            "%d folders have no readable metrics: see %s/unreadable",
            n_unreadable,
            output_dir,
        )
    return comparison


def store_leaderboard(files: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the leaderboard with each model's best result across experiments and its rank."""
    with job_scratch(files.sparkSession, "leaderboard"):
        folders = experiments.parse_metrics_folders(
            files, experiments.LEADERBOARD_FIELDS
        )
        return store(experiments.leaderboard(folders), output_path)
