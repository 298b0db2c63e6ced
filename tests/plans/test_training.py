from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.brute_force import is_plausible_sample_size
from tests.support.comparing import assert_same_rows, records, read_json_document, table
from tests.support.planted import N_TEST, N_TRAIN
from tests.support.traffic import traffic
from versegate.functions.metrics import QUALITY_METRICS
from versegate.models.song_model import SongModel
from versegate.plans import training
from versegate.plans.runs import OutputPaths
from versegate.sources.tables import read_table


@pytest.mark.parametrize(
    ("job", "kind"),
    [(training.train_network, "tuned"), (training.train_on_tfidf, "random_forest")],
    ids=["network", "classic"],
)
def test_training_saves_complete_model_and_metrics(
    spark, planted, tmp_path, shared_folder, job, kind
):
    output_paths = OutputPaths(str(tmp_path))
    stale_dir = Path(output_paths.model, "of an earlier model")
    stale_dir.mkdir(parents=True)
    result = job(planted.corpus, str(tmp_path), kind, planted.given)

    metrics = read_json_document(output_paths.metrics)
    assert metrics["n_rows"] == N_TEST
    assert all(metrics[name] > 0.95 for name in QUALITY_METRICS)
    assert metrics["total_time_s"] >= metrics["train_time_s"] > 0
    assert not stale_dir.exists()
    assert not list(shared_folder.iterdir())

    rescored_df = SongModel.load(spark, output_paths.model).predict(
        read_table(spark, planted.corpus.test)
    )
    assert_same_rows(records(rescored_df), records(result.predictions))


def test_embeddings_are_written_without_sort_buffering(
    spark, planted, tmp_path, monkeypatch
):
    write_metrics, original_store = {}, training.store

    def store_with_metrics(df, path, *partition_by):
        with traffic(spark) as write_metrics[Path(path).name]:
            return original_store(df, path, *partition_by)

    monkeypatch.setattr(training, "store", store_with_metrics)
    features_df = training.build_features(
        planted.corpus, str(tmp_path), "pooled", planted.given
    )
    assert features_df.count() == N_TRAIN + N_TEST
    assert write_metrics["embeddings"]["resultSize"] > 0
    assert write_metrics["embeddings"]["peakExecutionMemory"] == 0


def test_feature_tables_have_mllib_compatible_schema(
    spark, planted, tmp_path, shared_folder
):
    training.build_features(planted.corpus, str(tmp_path), "pooled", planted.given)
    train_df = read_table(spark, f"{tmp_path}/train")
    assert dict(train_df.dtypes) == {
        "song_id": "bigint",
        "label": "int",
        "features": "vector",
    }
    assert train_df.count() == N_TRAIN
    assert not list(shared_folder.iterdir())


def test_model_trained_on_saved_features_predicts_from_text(spark, planted, tmp_path):
    features_path = f"{tmp_path}/features"
    output_path = f"{tmp_path}/trained"
    training.build_features(planted.corpus, features_path, "projection", planted.given)
    params = {"layers": [512, 4, 2], "maxIter": 10}
    result = training.train_on_features(spark, features_path, output_path, params)
    assert (result.document["mlp_layers"], result.document["accuracy"]) == (
        [512, 4, 2],
        1,
    )

    model = SongModel.load(spark, OutputPaths(output_path).model)
    rescored_df = model.predict(read_table(spark, planted.corpus.test))
    assert_same_rows(records(rescored_df), records(result.predictions))


def test_missing_resource_error_includes_resource_name(planted, tmp_path):
    with pytest.raises(ValueError, match="lyric_encodings"):
        training.train_network(planted.corpus, str(tmp_path), "encoder", planted.given)
