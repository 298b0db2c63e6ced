import pytest

from tests.support.comparing import collect_sorted_rows
from versegate.operators.layout import skew_aware_left_join


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "hot keys apart"]
)
def test_skew_aware_join_matches_plain_left_join(spark, max_broadcast_bytes):
    word_expr = "CASE id % 3 WHEN 0 THEN 'w1' WHEN 1 THEN 'hot but unknown' ELSE 'w' || id END AS word"
    skewed_df = spark.range(600).selectExpr("id", word_expr)
    weights_df = spark.range(300).selectExpr("'w' || id AS word", "id / 2 AS weight")
    actual = skew_aware_left_join(
        skewed_df, weights_df, "word", max_broadcast_bytes, max_hot_keys=10
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed_df.join(weights_df, "word", "left")
    )
