"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from contextlib import closing
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from versegate.session import bulk_file_listing


class ParquetFileLayout(NamedTuple):
    """A Parquet file's size and row group count, which limit its read parallelism."""

    n_bytes: int
    n_row_groups: int


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Fail fast with FileNotFoundError if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"{description} not found at {path}. Check the path, or create it first."
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without a trailing slash, so paths can be compared."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_no_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Fail if overwriting the output would delete an input. Spark deletes before it reads."""
    output_prefix = f"{qualify_path(spark, output_path)}/"
    for path in input_paths:
        if f"{qualify_path(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"Writing {output_path} would destroy the input {path}.")


def inspect_parquet_files(
    df: DataFrame, max_files: int
) -> tuple[int, list[ParquetFileLayout]]:
    """Return the number of input files and the layouts of the first ``max_files``."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    layouts = []
    for index in range(min(len(input_files), max_files)):
        fs, hadoop_path = get_filesystem_and_path(
            spark, spark._jvm.java.net.URI(input_files[index])
        )
        reader_class = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
            size = fs.getFileStatus(hadoop_path).getLen()
            layouts.append(ParquetFileLayout(size, reader.getRowGroups().size()))
    return len(input_files), layouts


def fingerprint(spark: SparkSession, path: str) -> dict:
    """Fingerprint the files under a path to detect changes between runs.

    Hashes each file's path, size and modification time without reading its content.
    """
    files_df = _list_files(spark, path)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict(
        zip(
            ("path", "files", "digest"),
            (path, *files_df.agg(count("*"), digest).first()),
        )
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_folders(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the full path of each non-hidden ``folder`` that matches a glob pattern.

    Paths are fetched from the JVM in one call. Files are excluded using Spark's own file listing.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return spark.createDataFrame([], "folder string")
    jvm_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    paths = (
        spark._jvm.scala.Predef.genericWrapArray(jvm_paths).mkString("\0").split("\0")
    )
    matches_df = spark.createDataFrame(pa.table({"folder": paths}))
    files_df = _list_files(spark, pattern).select(col("path").alias("folder"))
    return matches_df.filter(~col("folder").rlike("/[_.][^/]*$")).join(
        files_df, "folder", "left_anti"
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file of any size, within or across file systems."""
    copy_args = (
        *get_filesystem_and_path(spark, source),
        *get_filesystem_and_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file from the driver."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into driver memory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    with bulk_file_listing(spark):
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )
