import json

import pytest

from tests.support.comparing import read_json_document, table, collect_sorted_rows
from versegate.sources import documents


def test_write_document_overwrites_existing_document(spark, tmp_path):
    metrics_dir = str(tmp_path / "metrics")
    assert documents.read_document(spark, metrics_dir) is None
    for document in ([{"model": "old"}], {"model": "né", "auc_roc": None}):
        documents.write_document(spark, metrics_dir, document)
        assert (
            documents.read_document(spark, metrics_dir)
            == read_json_document(metrics_dir)
            == document
        )


def test_read_document_concatenates_part_files_and_returns_none_if_truncated(
    spark, tmp_path
):
    (tmp_path / "part-00000").write_text('{"accuracy":')
    assert documents.read_document(spark, str(tmp_path)) is None
    (tmp_path / "part-00001").write_text("0.5}")
    assert documents.read_document(spark, str(tmp_path)) == {"accuracy": 0.5}


def test_read_document_raises_when_size_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "MAX_FETCHED_BYTES", 5)
    (tmp_path / "part-00000").write_text('{"accuracy": 0.5}')
    with pytest.raises(ValueError, match="more than 5 bytes"):
        documents.read_document(spark, str(tmp_path))


def test_metrics_glob_matches_all_directories_but_no_files(spark, tmp_path):
    for name in ("é +1", "no data"):
        (tmp_path / name).mkdir()
    for name in ("é +1/part-00000", "no data/_SUCCESS", "notes.txt", "_SUCCESS"):
        (tmp_path / name).write_text("{}")
    assert collect_sorted_rows(documents.read_metric_files(spark, f"{tmp_path}/*")) == [
        (f"file:{tmp_path}/no data", ".", None),
        (f"file:{tmp_path}/é +1", ".", None),
        (f"file:{tmp_path}/é +1", "part-00000", "{}"),
    ]
    assert documents.read_metric_files(spark, f"{tmp_path}/*/absent").isEmpty()


def test_republishing_model_overwrites_only_its_partition(spark, tmp_path):
    def publish(*rows):
        metrics_df = table(spark, "model string, auc_roc double", rows)
        return collect_sorted_rows(
            documents.write_model_documents(metrics_df, str(tmp_path))
        )

    publish(("a", 0.1), ("a/b", 0.2), ("a:b", 0.3))
    assert publish(("a", None)) == [("a", None), ("a/b", 0.2), ("a:b", 0.3)]
    assert read_json_document(tmp_path / "model=a") == {"model": "a", "auc_roc": None}


def test_preview_writes_first_rows_to_single_file(spark, tmp_path):
    preview_dir = tmp_path / "preview"
    assert documents.read_first_line(spark, str(preview_dir)) is None
    documents.write_preview(spark.range(100, numPartitions=4), str(preview_dir), 3)
    (part_file,) = preview_dir.glob("part-*")
    assert [json.loads(line)["id"] for line in part_file.read_text().splitlines()] == [
        0,
        1,
        2,
    ]
    assert documents.read_first_line(spark, str(preview_dir)) == '{"id":0}'


def test_missing_model_preview_reads_as_null(spark, tmp_path):
    previews_dir = str(tmp_path / "previews")
    models_df = table(spark, "model string", [("a",), ("b",)])
    assert documents.read_model_previews(models_df, previews_dir).dropna().isEmpty()

    scores_df = table(
        spark,
        "model string, position int, score double",
        [("a", 2, 0.5), ("a", 1, None)],
    )
    documents.write_model_previews(scores_df, previews_dir, ["score"])
    expected = [("a", 2, '{"score":null}'), ("b", None, None)]
    assert (
        collect_sorted_rows(documents.read_model_previews(models_df, previews_dir))
        == expected
    )
