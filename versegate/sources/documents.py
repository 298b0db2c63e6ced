"""Read and write JSON metrics documents and prediction previews for users and dashboards."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    from_json,
    left,
    lit,
    md5,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
)

from versegate.session import bulk_file_listing
from versegate.sources import filesystem
from versegate.sources.tables import create_summary_table

MAX_NAME_LENGTH = 100
MAX_FETCHED_BYTES = 64 * 1024 * 1024

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_FILES_SCHEMA = "folder string, file_name string, content string"


def write_document(spark: SparkSession, folder: str, document: dict | list) -> None:
    """Overwrite a folder with one indented JSON document."""
    json_col = lit(json.dumps(document, indent=2, allow_nan=False))
    spark.range(1, numPartitions=1).select(json_col).write.mode("overwrite").text(
        folder
    )


def read_document(spark: SparkSession, folder: str) -> dict | list | None:
    """Read a single run's JSON document, or return None if it is missing, empty or malformed.

    Raises ValueError above ``MAX_FETCHED_BYTES``; use ``read_metric_files`` for larger folders.
    """
    files_df = _read_part_files(spark, folder).select("file_name", "content")
    if (
        files_df.agg(F.sum(octet_length("content"))).first()[0] or 0
    ) > MAX_FETCHED_BYTES:
        raise ValueError(
            f"{folder} holds more than {MAX_FETCHED_BYTES} bytes of metrics."
        )
    parts = sorted(files_df.collect())
    try:
        return json.loads("\n".join(part.content for part in parts))
    except ValueError:
        return None


def read_metric_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files (``folder``, ``file_name``, ``content``) in all folders matching a glob.

    Each folder also gets a placeholder row with file name ``.``, so empty folders are included.
    """
    folders_df = filesystem.glob_folders(spark, pattern).withColumn(
        "file_name", lit(".")
    )
    return folders_df.unionByName(
        _read_part_files(spark, pattern), allowMissingColumns=True
    )


def write_model_documents(df: DataFrame, folder: str) -> DataFrame:
    """Write each row as a JSON document, partitioned by ``model``, and return all stored documents.

    Only the partitions of models present in ``df`` are overwritten.
    """
    json_col = to_json(struct("*"), {**_KEEP_NULLS_OPTIONS, "pretty": "true"})
    _write_partitioned_by_model(df.select(_safe_folder_name(), json_col), folder)
    files_df = _read_part_files(df.sparkSession, folder, recursive=True)
    return files_df.select(from_json("content", df.schema).alias("record")).select(
        "record.*"
    )


def write_preview(rows: DataFrame, folder: str, n_lines: int) -> None:
    """Sort by all columns and overwrite a folder with one JSON Lines file of the first rows."""
    preview_df = rows.orderBy(*(asc_nulls_last(name) for name in rows.columns)).limit(
        n_lines
    )
    preview_df.coalesce(1).write.mode("overwrite").options(**_KEEP_NULLS_OPTIONS).json(
        folder
    )


def read_first_line(spark: SparkSession, folder: str) -> str | None:
    """Return the first line of a single-file preview, or None if it is missing or empty."""
    first_row = (
        spark.read.text(folder).first() if filesystem.exists(spark, folder) else None
    )
    return first_row.value if first_row else None


def write_model_previews(
    previews_df: DataFrame, folder: str, fields: Sequence[str]
) -> None:
    """Overwrite one JSON Lines file per ``model``, with rows sorted by ``position``."""
    json_col = to_json(struct(*fields), _KEEP_NULLS_OPTIONS).alias("line")
    lines = previews_df.select(_safe_folder_name(), "position", json_col).repartition(
        "model"
    )
    _write_partitioned_by_model(
        lines.sortWithinPartitions("model", "position").drop("position"), folder
    )


def read_model_previews(models_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``n_lines`` and ``first_line`` of each model's preview, or nulls if it has none."""
    previews_df = _read_part_files(
        models_df.sparkSession, folder, recursive=True
    ).select(
        substring_index("folder", "/model=", -1).alias("name"),
        regexp_count("content", lit("\n")).cast("bigint").alias("n_lines"),
        substring_index("content", "\n", 1).alias("first_line"),
    )
    return (
        models_df.withColumn("name", _safe_folder_name())
        .join(previews_df, "name", "left")
        .drop("name")
    )


def _safe_folder_name() -> Column:
    """Sanitize ``model`` into a portable folder name, appending a hash if the name changed."""
    model = col("model")
    sanitized = left(regexp_replace(model, r"[^\w.-]|^$", "_"), lit(MAX_NAME_LENGTH))
    name = when(sanitized == model, model).otherwise(
        concat_ws("~", sanitized, md5(model))
    )
    return name.alias("model")


def _write_partitioned_by_model(lines: DataFrame, folder: str) -> None:
    filesystem.make_folder(lines.sparkSession, folder)
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("model").text(folder)


def _read_part_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Read one row per ``part-`` file under a glob path. The result is empty if nothing matches."""
    if not filesystem.glob_exists(spark, path):
        return create_summary_table(spark, [], _FILES_SCHEMA)
    with bulk_file_listing(spark):
        files_df = spark.read.text(
            path, wholetext=True, pathGlobFilter="part-*", recursiveFileLookup=recursive
        )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return files_df.select(
        regexp_replace(file_path, "/[^/]*$", "").alias("folder"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("content"),
    )
