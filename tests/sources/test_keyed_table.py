from pathlib import Path

import pytest

from tests.support.comparing import table, collect_sorted_rows
from versegate.sources import keyed_table
from versegate.sources.keyed_table import KeyedTable

SCHEMA = "word string, rank int"
FIRST_BATCH = [("kept", 1), ("beaten", 5), ("unranked", None), ("untouched", 3)]
SECOND_BATCH = [("kept", None), ("beaten", 4), ("unranked", 9), ("new", 2)]
EXPECTED_MERGED_ROWS = [
    ("beaten", 4, "first", "second"),
    ("kept", 1, "first", None),
    ("new", 2, "second", None),
    ("unranked", 9, "first", "second"),
    ("untouched", 3, "first", None),
]


@pytest.fixture
def words(spark, tmp_path) -> KeyedTable:
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["word"], ["rank"])
    target.upsert(table(spark, SCHEMA, FIRST_BATCH).repartition(4), "first")
    return target


def list_data_files(table_dir) -> set:
    return set(table_dir.glob("**/*.parquet"))


def test_upsert_keeps_lowest_rank_and_is_idempotent(spark, words, shared_folder):
    for load_id in ("second", "repeated"):
        words.upsert(table(spark, SCHEMA, SECOND_BATCH), load_id)
        assert collect_sorted_rows(words.read()) == EXPECTED_MERGED_ROWS
    assert not list(shared_folder.iterdir())


def test_sparse_updates_preserve_base_files_and_bound_segment_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_SEGMENTS", 3)
    target = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["word"], ["rank"], highest_wins=True
    )
    base_df = spark.range(40_000, numPartitions=40).selectExpr(
        "string(id) AS word", "0 AS rank"
    )
    target.upsert(base_df, "0")
    base_files = list_data_files(tmp_path)
    updates_df = base_df.filter("word % 1000 = 0")
    for load_id in range(1, 8):
        target.upsert(updates_df.selectExpr("word", f"{load_id} AS rank"), str(load_id))

    assert len(base_files) == 40 and base_files < list_data_files(tmp_path)
    assert len(list(tmp_path.glob("segment-*"))) <= 3 + 2
    counts_df = target.read().groupBy("rank", "inserted_in", "updated_in").count()
    assert collect_sorted_rows(counts_df) == [(0, "0", None, 39_960), (7, "0", "7", 40)]


def test_full_compaction_preserves_audit_columns(spark, words, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SEGMENTS", 1)
    words.upsert(table(spark, SCHEMA, SECOND_BATCH), "second")
    assert collect_sorted_rows(words.read()) == EXPECTED_MERGED_ROWS
    assert len({Path(file).parent for file in words.read().inputFiles()}) == 1


def test_upsert_can_be_retried_after_failed_commit(spark, words, monkeypatch):
    def fail_mid_write(spark, path, metadata):
        Path(path).write_text('{"version": ')
        raise OSError("storage went away")

    rows_before = collect_sorted_rows(words.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "write_note", fail_mid_write)
        words.upsert(table(spark, SCHEMA, [("never committed", 0)]), "failed")
    assert collect_sorted_rows(words.read()) == rows_before

    words.upsert(table(spark, SCHEMA, SECOND_BATCH), "second")
    assert collect_sorted_rows(words.read()) == EXPECTED_MERGED_ROWS


def test_uncommitted_files_from_killed_load_are_ignored(spark, words, tmp_path):
    # Simulate a crash after a task has written its output but before the job commits.
    orphan_dir = tmp_path / "segment-1" / "_temporary" / "0" / "task_0_0000_m_000000"
    table(spark, SCHEMA, [("killed", 2)]).write.parquet(str(orphan_dir))
    words.upsert(table(spark, SCHEMA, SECOND_BATCH), "second")
    assert collect_sorted_rows(words.read()) == EXPECTED_MERGED_ROWS
