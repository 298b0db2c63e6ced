import pytest
from pyspark.sql.functions import col

from tests.support.comparing import evaluate_expression
from versegate.functions.labels import argmax_name, normalize_label


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "string",
            {
                " Yes": 1,
                "\u3000e\x1f": 1,
                "NE\n": 0,
                "Non Explicit": 0,
                "non-explicit": 0,
            },
        ),
        ("string", dict.fromkeys(["1.0", "2", "maybe", "", "y es", "\u200byes", None])),
        ("boolean", {True: 1, False: 0, None: None}),
        ("int", {1: 1, 0: 0, 2: None}),
    ],
)
def test_normalize_label_uses_string_value_for_any_type(spark, kind, cases):
    assert evaluate_expression(
        spark, normalize_label(col("value")), cases, kind
    ) == list(cases.values())


def test_argmax_name_returns_first_name_on_tie(spark):
    name = argmax_name(["a", "b", "c"], col("value"))
    scores = [[0.1, 0.7, 0.7], [0.9, 0.2, 0.3], None]
    assert evaluate_expression(spark, name, scores, "array<double>") == ["b", "a", None]
