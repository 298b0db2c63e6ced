"""Queries that read and compare metrics across experiments."""

from pyspark.sql import DataFrame, SparkSession

from versegate.operators.experiments import (
    LEADERBOARD_FIELDS,
    leaderboard,
    parse_metrics_folders,
)
from versegate.plans.reporting import compare_experiments
from versegate.queries.tables import Tables


def read_metrics_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the parse status of each experiment's metrics.

    Returns the data file count ``n_files``, the ``status`` (ok, missing, empty or invalid) and
    ``n_records`` per ``folder``.
    """
    parsed_df = parse_metrics_folders(
        Tables(spark, sf_dir).read("metric_files"), fields=()
    )
    return parsed_df.selectExpr(
        "folder", "n_files", "status", "bigint(size(records)) AS n_records"
    )


def report_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a comparison table of the best model from each experiment with valid metrics.

    Returns ``n_records`` and the record with the highest weighted F1 per ``folder``. Missing
    metrics default to 0.
    """
    tables = Tables(spark, sf_dir)
    return compare_experiments(tables.read("metric_files"), tables.new_output("report"))


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank models across all experiments by their best weighted F1.

    Returns one row per ``model`` with its rank ``place`` (shared on ties), ``n_records``, and the
    ``folder`` and metrics of its best record.
    """
    metric_files_df = Tables(spark, sf_dir).read("metric_files")
    return leaderboard(parse_metrics_folders(metric_files_df, LEADERBOARD_FIELDS))
