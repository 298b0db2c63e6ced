from tests.support.comparing import evaluate_expression
from versegate.functions.json_values import parse_metric_records


def test_accepts_only_a_single_json_object_or_array(spark):
    # Two valid documents, followed by synthetic invalid ones.
    valid = [' {"a": 1}\n', "[]"]
    invalid = [
        "",
        "3",
        "{} {}",
        "{},{}",
        "[1]]",
        '{"a": NaN}',
        '{"a": 1,}',
        "[" * 10**5,
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_metric_records("value", ()).isNotNull(), valid + invalid
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_type_mismatches_are_null_and_duplicate_keys_use_last_value(spark):
    values = [
        "1",
        "0.25",
        "2e-1",
        "1" + "0" * 40,
        '"0.5"',
        "true",
        "null",
        "[1]",
        '"\\ud800"',
    ]
    texts = [f'{{"x": 7, "model": {value}, "x": {value}}}' for value in values]
    records = [
        record
        for (record,) in evaluate_expression(
            spark, parse_metric_records("value", ["x"]), texts
        )
    ]
    assert [record["x"] for record in records] == [1.0, 0.25, 0.2, 1e40, *[None] * 5]
    assert [record["model"] for record in records] == [
        *[None] * 4,
        "0.5",
        *[None] * 3,
        "?",
    ]
