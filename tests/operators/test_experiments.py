import json

import pytest

from tests.support.comparing import table, collect_sorted_rows
from versegate.operators.experiments import leaderboard, parse_metrics_folders

FILE_SCHEMA = "folder string, file_name string, content string"


def test_parses_very_large_json_document(spark):
    large_json_expr = (
        """concat('{"model": "m", "notes": "', repeat(string(id), 140000000), '"}')"""
    )
    files = spark.range(1).selectExpr("'large'", "'part-0'", large_json_expr)
    folders = parse_metrics_folders(
        files.toDF("folder", "file_name", "content"), fields=()
    )
    assert collect_sorted_rows(folders) == [("large", 1, "ok", [{"model": "m"}])]


def test_keeps_records_with_duplicate_json_keys_in_new_session(spark):
    document = (
        '[{"model": "a", "f1_weighted": 0.5}, {"model": "b", "p": {"k": 1, "k": 1}}]'
    )
    files = table(spark.newSession(), FILE_SCHEMA, [("run", "part-0", document)])
    ranks = leaderboard(parse_metrics_folders(files)).select("model", "place")
    assert collect_sorted_rows(ranks) == [("a", 1), ("b", 2)]


@pytest.mark.usefixtures("many_slices")
def test_tied_models_share_rank(spark):
    f1_scores = {f"model {i}": i % 20 / 20 for i in range(60)}
    rows = [
        (m, "part-0", json.dumps({"model": m, "f1_weighted": f1}))
        for m, f1 in f1_scores.items()
    ]
    ranks = leaderboard(parse_metrics_folders(table(spark, FILE_SCHEMA, rows))).select(
        "model", "place"
    )
    expected = {
        m: 1 + sum(other > f1 for other in f1_scores.values())
        for m, f1 in f1_scores.items()
    }
    assert dict(collect_sorted_rows(ranks)) == expected
