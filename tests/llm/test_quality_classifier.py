import numpy as np
import pytest

from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support.comparing import records, table, collect_sorted_rows
from versegate.llm import quality_classifier
from versegate.llm.quality_classifier import with_statistics

# Transformations that turn prose into synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:40]}\n" * 20,
)


def make_labelled_df(spark, seeds: range, extra_rows=()):
    def make_example(seed: int) -> tuple[str, int]:
        text = generate_text(seed, 40 + seed % 300)
        return (TEXT_CORRUPTIONS[seed % 3](text), 0) if seed % 5 == 0 else (text, 1)

    rows = [*map(make_example, seeds), *extra_rows]
    return with_statistics(table(spark, "text string, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("no label", None), ("other label", 2)]
    return quality_classifier.train(
        make_labelled_df(spark, range(200), invalid_rows), "quality"
    )


def test_accuracy_on_held_out_data(spark, model):
    rows = records(model.score(make_labelled_df(spark, range(1000, 1200))))
    assert sum(row["predicted"] == row["quality"] for row in rows) >= 198


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    train_df = make_labelled_df(spark, range(60))
    rows = records(
        quality_classifier.train(train_df, "quality", 0.3, 0.4).score(train_df)
    )
    features, labels = (
        np.array([row[name] for row in rows]) for name in ("statistics", "quality")
    )
    classes = [features[labels == label] for label in (0, 1)]
    priors = np.array([len(samples) + 1 for samples in classes]) / (len(features) + 2)
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = priors[0] * covariances[0] + priors[1] * covariances[1]
    total_var = (
        pooled.diagonal()
        + priors.prod() * (classes[0].mean(0) - classes[1].mean(0)) ** 2
    )

    def density(label: int) -> np.ndarray:
        shrunk_cov = 0.6 * (0.7 * covariances[label] + 0.3 * pooled) + 0.4 * np.diag(
            total_var + 1e-4
        )
        centred = features - classes[label].mean(0)
        sq_distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(shrunk_cov), centred
        )
        return (
            priors[label]
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    assert [row["score"] for row in rows] == pytest.approx(
        density(1) / (density(0) + density(1))
    )


def test_scores_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark))
    rows = records(model.score(with_statistics(docs), threshold=0.3))
    assert len(rows) == docs.count()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert model.score(with_statistics(documents(spark, []))).isEmpty()


@pytest.mark.parametrize(("numbers", "score"), [(range(0), 0.5), (range(1, 4), 0.8)])
def test_missing_class_falls_back_to_prior_and_tie_predicts_positive(
    spark, numbers, score
):
    prior_model = quality_classifier.train(make_labelled_df(spark, numbers), "quality")
    scored_df = prior_model.score(make_labelled_df(spark, range(5))).select(
        "score", "predicted"
    )
    assert collect_sorted_rows(scored_df) == [(pytest.approx(score), 1)] * 5


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(f"{tmp_path}/model.json")
    loaded = quality_classifier.QuadraticDiscriminant.load(f"{tmp_path}/model.json")
    docs = make_labelled_df(spark, range(6))
    assert records(loaded.score(docs)) == records(model.score(docs))
