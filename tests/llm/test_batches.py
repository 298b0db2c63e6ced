import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from tests.support.comparing import collect_sorted_rows
from versegate.llm import batches
from versegate.llm.fitting import bounded_sample


def test_memoization_computes_each_value_once_until_cache_is_full(monkeypatch):
    cache_misses = []

    def to_upper(values: pa.Array) -> pa.Array:
        cache_misses.extend(values.to_pylist())
        return pc.utf8_upper(values)

    monkeypatch.setattr(batches, "MEMO_BYTES", 25)
    memoized = batches.MemoizedBatchFunction(to_upper)
    for batch in ("aba", "bcd", "cab"):
        assert memoized(pa.array([*batch])).to_pylist() == [*batch.upper()]
    assert cache_misses == [*"abcdc"]


def test_filter_on_computed_field_does_not_reevaluate_udf(spark, capsys):
    schema = "a long, id long"
    df = batches.with_row_fields(spark.range(3), lambda n: (n, -n), col("id"), schema)
    df.filter("a > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_sorted_rows(df.filter("a > 0")) == [(-2, 2), (-1, 1)]


def test_text_or_empty_replaces_invalid_utf8(spark):
    df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted_rows(df.select(batches.text_or_empty("text"))) == [
        ("a\ufffd",)
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), 40, "id"))
        for n in (1, 7)
    )
    assert first == second and len(first) == 40
