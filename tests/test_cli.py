import json
import shutil

import pytest

from tests.support.comparing import read_json_document, collect_sorted_rows
from tests.support.planted import DIMENSION, N_TRAIN
from versegate.cli import main
from versegate.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_end_to_end_from_csv_to_predictions(spark, planted, tmp_path):
    raw, train, test, model, scores = (
        tmp_path / n for n in ("raw", "train", "test", "nb", "out")
    )
    run("ingest", planted.csv, raw)
    run("prepare", raw, tmp_path, "--split-seed", 1)
    run("train", train, test, model, "--model", "naive_bayes", "--set", "smoothing=0.5")
    assert read_json_document(model / "metrics")["smoothing"] == 0.5
    run("classify", raw, model, scores)
    assert (
        read_table(spark, str(scores)).filter("prediction = label").count() == N_TRAIN
    )


def test_snapshot_splits_merged_corpus_into_train_and_test(spark, planted, tmp_path):
    run("ingest", planted.csv, tmp_path / "raw", "--by-position")
    for delivery in ("first", "again"):
        run("merge", tmp_path / "raw", tmp_path / "corpus", "--delivery", delivery)
    run("snapshot", tmp_path / "corpus", tmp_path)
    assert (
        sum(read_table(spark, f"{tmp_path}/{n}").count() for n in ("train", "test"))
        == N_TRAIN
    )


def test_train_applies_skip_gram_settings(planted, tmp_path):
    options = ["--skip-gram", "size=16,window=2,passes=3", "--set", "maxIter=5"]
    run("train", planted.corpus.train, planted.corpus.test, tmp_path, *options)
    assert read_json_document(tmp_path / "metrics")["embedding_dim"] == 16


def test_detect_reuses_saved_detector_with_overrides(planted, tmp_path):
    resources = planted.given
    first = tmp_path / "first"
    second = tmp_path / "second"
    model_args = [
        "--token-vectors",
        resources.token_vectors,
        "--category-heads",
        resources.category_heads,
    ]
    model_args += ["--dimension", DIMENSION]
    run("detect", planted.corpus.test, first, "--detector", "threshold", *model_args)
    run("detect", planted.corpus.test, second, "--saved", first, "--threshold", 0.99)
    assert [
        read_json_document(path / "metrics")["f1_explicit"] for path in (first, second)
    ] == [1, 0]
    # Every synthetic song starts with a stop word, so the first token carries no signal.
    run("detect", planted.corpus.test, second, "--saved", first, "--max-tokens", 1)
    assert read_json_document(second / "metrics")["f1_explicit"] == 0


def test_report_lists_unreadable_folders_without_failing(spark, tmp_path):
    metrics = [
        {"model": "worse", "f1_weighted": 0.5},
        {"model": "better", "f1_weighted": 0.7},
    ]
    for name, parts in {
        "a+b c": [json.dumps(metrics)],
        "cut off": ["{"],
        "no files": [],
    }.items():
        folder = tmp_path / "runs" / name
        folder.mkdir(parents=True)
        for part in parts:
            (folder / "part-00000").write_text(part)

    run("report", tmp_path / "runs" / "*", tmp_path)
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/comparison").select("model")
    ) == [("better",)]
    unreadable_df = read_table(spark, f"{tmp_path}/unreadable").select("status")
    assert collect_sorted_rows(unreadable_df) == [("invalid",), ("missing",)]

    run("leaderboard", tmp_path / "runs" / "*", tmp_path / "places")
    leaderboard_df = read_table(spark, f"{tmp_path}/places").select("place", "model")
    assert collect_sorted_rows(leaderboard_df) == [(1, "better"), (2, "worse")]


def test_evaluate_writes_four_tables(spark, folders, tmp_path, shared_folder):
    run("evaluate", f"{folders['odd']}/run_predictions.parquet", tmp_path)
    table_names = {path.name for path in tmp_path.iterdir()}
    assert table_names == {"confusion", "report", "roc", "thresholds"}
    best_threshold_df = read_table(spark, f"{tmp_path}/thresholds").filter(
        "model = 'ordinary'"
    )
    assert collect_sorted_rows(best_threshold_df) == [
        ("ordinary", 0.4, 3, 1, 0, 1, 6 / 7)
    ]
    assert not list(shared_folder.iterdir())


def test_query_writes_result_and_leaves_no_temp_files(
    spark, folders, tmp_path, shared_folder, capsys
):
    run("query", "ingest_song_csv", folders["odd"], "--output", tmp_path, "--rows", 1)
    assert "only showing top 1 row" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path)).count() == 12
    assert not list(shared_folder.iterdir())


def test_query_help_includes_summaries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "  confusion_matrix\n      The four cells" in capsys.readouterr().out


def test_missing_input_fails_with_error_message(tmp_path, job_log):
    assert main(["prepare", str(tmp_path / "absent"), str(tmp_path)]) == 1
    assert "Parquet table not found" in job_log.text


@pytest.mark.parametrize(
    "command",
    [
        "ingest {0}/exports {0}",
        "prepare {0}/train {0}",
        "prepare {0}/lake/old {0}",
        "features {0}/train {0}/test {0}/",
        "weigh-terms {0}/train file://{0}/train",
        "classify {0}/raw {0}/trained {0}/trained",
        "embed {0}/train {0}/test {0}/x/.. --pretrained-model elsewhere",
        "annotate {0}/test {0}/test --pretrained-model elsewhere --name toxicity",
        "leaderboard {0}/*/metrics {0}",
        "query clean_lyrics {0} --output {0}",
    ],
)
def test_rejects_output_path_that_overwrites_input(folders, tmp_path, job_log, command):
    (tmp_path / "lake").mkdir()
    raw = shutil.copyfile(
        f"{folders['odd']}/songs_raw.parquet", tmp_path / "lake" / "old"
    )
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert "would destroy the input" in job_log.text
    assert raw.exists()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--model", "naive_bayes", "--set", "maxIter=3"], "no parameters ['maxIter']"),
        (
            ["--model", "pooled", "--dimension", "300"],
            "12 token vectors do not have 300 numbers",
        ),
    ],
)
def test_invalid_settings_fail_with_error_message(
    planted, tmp_path, job_log, options, message
):
    paths = [planted.corpus.train, planted.corpus.test, str(tmp_path)]
    assert (
        main(
            ["train", *paths, "--token-vectors", planted.given.token_vectors, *options]
        )
        == 1
    )
    assert message in job_log.text
