"""Ranks, running totals and top-N rows for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from versegate.operators.layout import merge_group_id
from versegate.sources.workspace import truncate_lineage

SLICE = "_slice"
ROWS_PER_SLICE = 100_000


def with_sorted_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Sort rows and split them into slices of bounded size, with increasing ids in ``SLICE``.

    The group keys are only tie-breakers, so even a large group is spread across slices, and
    the sort compares numbers instead of group names.
    """
    slice_id = expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
    return rows.orderBy(*order_by, *keys).withColumn(SLICE, slice_id)


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum over the preceding rows of a window, excluding the current row; 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """For each named value, add its inclusive running sum and its group sum (``<name>_total``).

    ``order_by`` must have no ties within a group. Slices are summed in parallel; only their
    subtotals are shuffled to a single task per group.
    """
    sliced = truncate_lineage(
        with_sorted_slices(rows, keys, order_by).withColumns(values)
    )
    slice_keys = [SLICE, *keys]
    group_window = Window.partitionBy(*keys)
    slice_totals = sliced.groupBy(slice_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = slice_totals.select(
        *slice_keys,
        *(
            exclusive_running_sum(name, group_window.orderBy(SLICE)).alias(
                f"{name}_offset"
            )
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(offsets, slice_keys).select(
        *rows.columns,
        *(
            (col(f"{name}_offset") + F.sum(name).over(running_window)).alias(name)
            for name in values
        ),
        *(f"{name}_total" for name in values),
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    A partial top-N runs in parallel on salted keys first, so the final ranking of a group sees at
    most ``MERGE_GROUPS * n`` rows, regardless of the number of input partitions.
    """

    def select_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(col("position") <= n)

    salted = rows.withColumn("_shortlist", merge_group_id())
    return select_top_n(
        select_top_n(salted, *keys, "_shortlist").drop("_shortlist"), *keys
    )
