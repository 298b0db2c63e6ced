from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from tests.support.comparing import records, collect_sorted_rows
from versegate.operators.ordering import (
    SLICE,
    top_n_per_group,
    with_sorted_slices,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which one hot key holds about half of the rows."""
    columns = (
        "if(id % 2 = 0, 0, id % 7) AS key",
        "xxhash64(id) AS rank",
        "id % 5 AS amount",
    )
    return spark.range(4000, numPartitions=6).selectExpr(*columns)


def test_hot_key_is_balanced_across_tasks_in_bounded_slices(skewed):
    sliced_df = with_sorted_slices(skewed, ["key"], [col("rank")]).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(records(sliced_df), key=lambda row: row["rank"])
    slice_ids = [row[SLICE] for row in rows]
    rows_per_task = Counter(row["task"] for row in rows)
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) == 7
    assert len(rows_per_task) == 8
    assert max(rows_per_task.values()) < 1000


def test_running_totals_match_window_sum(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(desc("rank"))),
        F.sum("amount").over(window),
    )
    actual_df = with_running_totals(
        skewed, ["key"], [desc("rank")], so_far=col("amount")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_top_n_per_group_matches_window_row_number(skewed):
    position = row_number().over(Window.partitionBy("key").orderBy("rank"))
    expected_df = skewed.withColumn("position", position).filter("position <= 300")
    assert collect_sorted_rows(
        top_n_per_group(skewed, ["key"], [col("rank")], 300)
    ) == collect_sorted_rows(expected_df)
