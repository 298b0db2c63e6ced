"""Parse and compare experiment metrics files (``folder``, ``file_name``, ``content``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from versegate.functions.json_values import parse_metric_records
from versegate.functions.metrics import QUALITY_METRICS
from versegate.operators.layout import with_column_computed_once
from versegate.operators.ordering import with_running_totals
from versegate.sources.workspace import truncate_lineage

NUMERIC_FIELDS = (*QUALITY_METRICS, "train_time_s", "eval_time_s", "total_time_s")
COMPARED_FIELDS = ("accuracy", "f1_weighted", "f1_macro", "auc_roc")
LEADERBOARD_FIELDS = (
    "f1_weighted",
    "f1_macro",
    "f1_explicit",
    "accuracy",
    "auc_roc",
    "train_time_s",
)


def parse_metrics_folders(
    files: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return ``n_files``, ``status`` (missing, empty, invalid or ok) and ``records`` per folder.

    A folder's ``part-`` files together form one JSON document: a record, an array of records or
    an object with a ``results`` array. Each record has ``model`` and the numeric ``fields``,
    which are null if missing or of the wrong type.
    """
    documents = with_column_computed_once(
        _concat_part_files(files), "records", parse_metric_records("text", fields)
    )
    status = (
        when(col("n_files") == 0, "missing")
        .when(~col("text").rlike(r"\S"), "empty")
        .when(col("records").isNull(), "invalid")
        .otherwise("ok")
    )
    records = coalesce("records", array())
    return documents.select(
        "folder", "n_files", status.alias("status"), records.alias("records")
    )


def select_best_per_folder(folders: DataFrame) -> DataFrame:
    """Select each valid folder's record with the highest weighted F1; missing metrics become 0."""
    best = _select_best_records(folders, "folder").fillna(0.0, COMPARED_FIELDS)
    return best.select("folder", "n_records", "model", *COMPARED_FIELDS)


def leaderboard(folders: DataFrame) -> DataFrame:
    """Rank models by their best record across all folders; ties share the same ``place``."""
    best = truncate_lineage(
        _select_best_records(folders, "model").filter(col("model").isNotNull())
    )
    score_counts = best.groupBy("merit").count()
    cumulative = with_running_totals(
        score_counts, [], [desc("merit")], as_good=col("count")
    )
    ranks = cumulative.select(
        "merit", (col("as_good") - col("count") + 1).alias("place")
    )
    return best.join(ranks, "merit").select(
        "model", "place", "n_records", "folder", *LEADERBOARD_FIELDS
    )


def _select_best_records(folders: DataFrame, key: str) -> DataFrame:
    """Select the top record per key by ``merit`` (weighted F1); break ties by folder, position."""
    records = folders.select(
        "folder", posexplode("records").alias("position", "record")
    )
    records = records.select("folder", "position", "record.*")
    records = records.withColumn("merit", coalesce("f1_weighted", lit(0.0)))
    sort_key = struct(-col("merit"), "folder", "position")
    best = min_by(struct(*records.drop(key, "position").columns), sort_key)
    best_per_key = records.groupBy(key).agg(
        count("*").alias("n_records"), best.alias("best")
    )
    return best_per_key.select(key, "n_records", "best.*")


def _concat_part_files(files: DataFrame) -> DataFrame:
    is_part = col("file_name").startswith("part-")
    parts = sort_array(collect_list(when(is_part, struct("file_name", "content"))))
    return files.groupBy("folder").agg(
        count_if(is_part).alias("n_files"),
        array_join(parts["content"], "\n").alias("text"),
    )
