"""Helpers that tune a query plan without changing its result."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    octet_length,
    spark_partition_id,
)

from versegate.sources.workspace import truncate_lineage

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 100_000
MERGE_GROUPS = 256
_BYTES_PER_VALUE = 16


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows in memory or on disk within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters use it.

    After a plain ``withColumn``, Catalyst inlines the whole expression into each downstream filter.
    Wrapping it in a single-row generator prevents this predicate pushdown.
    """
    return rows.withColumn(name, explode(array(expr)))


def merge_group_id() -> Column:
    """Assign each partition to one of ``MERGE_GROUPS`` groups.

    Merging partial results per group first prevents a single task from receiving all of them.
    """
    return spark_partition_id() % MERGE_GROUPS


def skew_aware_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join rows to a narrow numeric lookup table on a heavily skewed string key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise only hot keys
    are broadcast: those in more than ``1 / max_hot_keys`` of the rows, which bounds their number.
    The remaining rows have no hot keys and use a shuffle join.
    """
    lookup = truncate_lineage(lookup)
    row_bytes = octet_length(key) + _BYTES_PER_VALUE * len(lookup.columns)
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), key, "left")

    key_counts = truncate_lineage(rows.groupBy(key).count())
    total_rows = key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.filter(col("count") > total_rows / max_hot_keys).select(key)
    hot_rows = rows.join(broadcast(hot_keys.join(lookup, key, "left")), key)
    other_rows = rows.join(broadcast(hot_keys), key, "left_anti").join(
        lookup, key, "left"
    )
    return hot_rows.unionByName(other_rows)


def count_rows_per_partition(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each non-empty ``partition``, to inspect parallelism and skew."""
    partition = spark_partition_id().alias("partition")
    return rows.groupBy(*by, partition).agg(count("*").alias("n_rows"))
