import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from versegate.operators.layout import count_rows_per_partition
from versegate.sources.tables import (
    MIN_SPLIT_BYTES,
    collect_bounded,
    read_table,
    spread,
)


@pytest.mark.parametrize(("row_groups_per_core", "shuffled"), [(0, True), (2, False)])
def test_scan_is_repartitioned_only_if_file_is_not_splittable(
    spark, tmp_path, row_groups_per_core, shuffled
):
    n_cores = spark.sparkContext.defaultParallelism
    if n_cores < 2:
        pytest.skip("There is nothing to share on one core.")
    values = np.random.default_rng(0).random(n_cores * MIN_SPLIT_BYTES // 8)
    row_group_size = len(values) // max(row_groups_per_core * n_cores, 1)
    pq.write_table(
        pa.table({"x": values}), tmp_path / "a b.parquet", row_group_size=row_group_size
    )

    df = read_table(spark, str(tmp_path))
    assert (spread(df) is not df) == shuffled
    assert count_rows_per_partition(spread(df)).count() > n_cores / 2


def test_small_table_is_not_repartitioned(spark, planted):
    df = read_table(spark, planted.corpus.train)
    assert spread(df) is df


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_table(spark, str(tmp_path / "absent"))
