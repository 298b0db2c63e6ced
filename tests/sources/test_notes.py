import pytest

from versegate.sources.notes import RunProgress

INPUTS = {"stages": ("a", "b")}


@pytest.fixture
def stopped(spark, tmp_path):
    """Return the progress file path of a run that was interrupted after its first step."""
    path = tmp_path / "progress.json"
    RunProgress(spark, str(path), INPUTS).record("a", {"n_rows": 3})
    return path


def test_only_incomplete_runs_are_resumed(spark, stopped):
    progress = RunProgress(spark, str(stopped), INPUTS)
    assert progress.finished == {"a": {"n_rows": 3}}
    progress.complete()
    assert RunProgress(spark, str(stopped), INPUTS).finished == {}


def test_progress_resets_when_inputs_change(spark, stopped):
    assert RunProgress(spark, str(stopped), {"stages": ("a",)}).finished == {}


def test_truncated_progress_file_is_ignored(spark, stopped):
    stopped.write_bytes(stopped.read_bytes()[:40])
    assert RunProgress(spark, str(stopped), INPUTS).finished == {}
