"""Helpers for reading and writing Parquet tables."""

import logging
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from versegate.sources import filesystem

log = logging.getLogger(__name__)

MIN_BYTES_PER_TASK = 256 * 1024
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MAX_INSPECTED_FILES = 8


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising FileNotFoundError if it is missing."""
    filesystem.require_exists(spark, path, "Parquet table")
    return spark.read.parquet(path)


def read_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table, in schema order."""
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing."""
    if not filesystem.exists(spark, path):
        return create_summary_table(spark, [], schema)
    return read_columns(spark, path, schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that has too few splits to parallelize expensive per-row work.

    Spark does not split row groups or small files. If that would leave at least half the cores
    idle and there is enough data, the rows are shuffled. Otherwise ``df`` is returned unchanged.
    """
    n_files, layouts = filesystem.inspect_parquet_files(df, MAX_INSPECTED_FILES)
    if not layouts:
        return df
    scale = n_files / len(layouts)
    split_counts = (
        min(n_groups, math.ceil(size / MIN_SPLIT_BYTES)) for size, n_groups in layouts
    )
    n_splits = scale * sum(split_counts)
    n_bytes = scale * sum(layout.n_bytes for layout in layouts)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, int(n_bytes / MIN_BYTES_PER_TASK))
    return df.repartition(n_partitions) if n_partitions >= 2 * max(n_splits, 1) else df


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and read it back, truncating the lineage."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Unlike an append, this is idempotent: retrying after a failure does not create duplicates.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def log_shape(name: str, df: DataFrame) -> int:
    """Log a DataFrame's row count and columns, and return the count."""
    n_rows = df.count()
    log.info("%s: %d rows, columns %s", name, n_rows, df.columns)
    return n_rows


def select_case_insensitive(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select columns by their lowercase names, filling missing optional columns with nulls."""
    column_map = {name.lower(): name for name in reversed(df.columns)}
    missing = [name for name in required if name not in column_map]
    if missing:
        raise ValueError(f"Missing columns {missing}. The table has {df.columns}.")
    names = (*optional, *required)
    columns = (
        df[column_map[name]] if name in column_map else lit(None) for name in names
    )
    return df.select(*columns).toDF(*names)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as model parameters, to Arrow. Fail above ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return arrow_table


def create_summary_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary records, ignoring fields that are not in the schema."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
