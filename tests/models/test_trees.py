import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from tests.support.comparing import collect_sorted_rows
from versegate.models import tree_growing
from versegate.models.trees import LEAF_PENALTY, BoostedTrees, RandomForest

N_FEATURES = 10_000_000
COUNTS = np.random.default_rng(0).choice([0, 0, 1, 2, 4], (600, 4))
# A song is explicit if the first term occurs at least twice and the second is absent.
LABELS = ((COUNTS[:, 0] >= 2) & (COUNTS[:, 1] == 0)).astype(int)


@pytest.fixture(scope="module")
def songs(spark):
    def make_vector(counts):
        return Vectors.sparse(
            N_FEATURES, {1000 * i: float(n) for i, n in enumerate(counts) if n}
        )

    rows = [(i, make_vector(counts), int(LABELS[i])) for i, counts in enumerate(COUNTS)]
    return (
        spark.createDataFrame(rows, ["song_id", "features", "label"])
        .coalesce(2)
        .cache()
    )


def scores(estimator, songs) -> np.ndarray:
    scored = estimator.fit(songs).transform(songs).select("song_id", "score")
    return np.array([score for _, score in collect_sorted_rows(scored)])


def test_stump_takes_newton_step_for_best_split(songs):
    prior = LABELS.mean()

    def compute_newton_steps(split_mask: np.ndarray) -> np.ndarray:
        residual_sums = np.bincount(split_mask, LABELS - prior)
        leaf_sizes = np.bincount(split_mask)
        return (residual_sums / (leaf_sizes * prior * (1 - prior) + LEAF_PENALTY))[
            split_mask.astype(int)
        ]

    candidates = (
        compute_newton_steps(column >= threshold)
        for column in COUNTS.T
        for threshold in (1, 2, 4)
    )
    best_step = max(candidates, key=lambda step: step @ (LABELS - prior))
    expected = 1 / (1 + (1 - prior) / prior * np.exp(-0.5 * best_step))
    stump = BoostedTrees(maxIter=1, maxDepth=1, stepSize=0.5)
    assert scores(stump, songs) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    "estimator",
    [RandomForest(30, 7), BoostedTrees(3, 2, 0.8)],
    ids=["forest", "boosting"],
)
def test_learns_feature_interaction_regardless_of_partitioning(
    songs, estimator, monkeypatch
):
    monkeypatch.setattr(tree_growing, "MAX_CANDIDATES", 100)
    actual = scores(estimator, songs)
    assert ((actual > 0.5) == LABELS).all()
    assert (scores(estimator, songs.repartition(3)) == actual).all()


@pytest.fixture(scope="module")
def wordy_songs(spark):
    """Return songs with 40 unique terms each; explicit ones share two equally predictive terms."""

    def make_vector(i):
        terms = [*([3, 4] if i % 2 else []), *range(40 * i + 10, 40 * i + 50)]
        return Vectors.sparse(N_FEATURES, terms, [1.0] * len(terms))

    rows = [(make_vector(i), i % 2) for i in range(300)]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(6).cache()


@pytest.fixture
def fetched_bytes(monkeypatch) -> list[int]:
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def test_boosting_collects_best_splits_instead_of_histograms(
    wordy_songs, fetched_bytes
):
    model = BoostedTrees(maxIter=1, maxDepth=1).fit(wordy_songs)
    assert set(model.getOrDefault(model.nodes)["feature"]) == {tree_growing.LEAF, 3}
    assert max(fetched_bytes) < 5_000


def test_forest_collected_bytes_do_not_grow_with_shard_count(
    songs, fetched_bytes, monkeypatch
):
    forest = RandomForest(numTrees=500, maxDepth=2)
    repartitioned_df = songs.repartition(6)
    nodes, total_bytes = {}, {}
    for n_shards in (1, 6):
        monkeypatch.setattr(tree_growing, "TASKS_PER_SHARD", 6 // n_shards)
        fetched_bytes.clear()
        model = forest.fit(repartitioned_df)
        nodes[n_shards], total_bytes[n_shards] = model.getOrDefault(model.nodes), sum(
            fetched_bytes
        )
    assert nodes[6] == nodes[1]
    assert total_bytes[6] < 1.1 * total_bytes[1]
