"""Extract files from archive tables that store one CSV export or model file per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    substring_index,
)

from versegate.sources import filesystem


def unpack_exports(
    exports: DataFrame, folder: str, group_by: Sequence[str] = ()
) -> None:
    """Write each export as a separate CSV file in a ``file_id=<id>/`` partition of a new folder."""
    files_df = exports.select(
        *group_by, "file_id", coalesce("content", lit("")).alias("content")
    )
    files_df.write.partitionBy(*group_by, "file_id").text(folder, lineSep="\n")


def unpack_without_ids(exports: DataFrame, folder: str) -> None:
    """Write each export as a separate CSV file in a new, unpartitioned folder.

    Use when ``file_id`` is not needed: one partition per file is slow to create, commit and list.
    """
    files_df = exports.select(coalesce("content", lit("")))
    files_df.write.option("maxRecordsPerFile", 1).text(folder, lineSep="\n")


def with_file_id(songs_df: DataFrame) -> DataFrame:
    """Replace ``source_file`` with the ``file_id`` parsed from the unpacked export's path."""
    file_id = regexp_extract("source_file", r"file_id=(-?\d+)/[^/]+$", 1).cast("bigint")
    return songs_df.withColumn("source_file", file_id).withColumnRenamed(
        "source_file", "file_id"
    )


def unpack_model(files_df: DataFrame, model_name: str, folder: str) -> None:
    """Write the ``content`` of each row whose ``path`` is ``<model_name>/<file>`` to a folder."""
    basename = substring_index("path", "/", -1)
    model_df = files_df.filter(
        col("path") == concat(lit(f"{model_name}/"), basename)
    ).select(basename, "content")
    for file_name, content in model_df.toLocalIterator():
        filesystem.write_small_file(
            files_df.sparkSession, f"{folder}/{file_name}", content
        )
