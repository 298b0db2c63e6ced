import pytest

from versegate.operators import ordering
from versegate.session import temporary_setting


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Simulate a large table by forcing multiple shuffle partitions with several slices each."""
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 7)
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
