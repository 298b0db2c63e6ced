from collections import Counter

import pytest

from tests.support.brute_force import is_plausible_sample_size
from tests.support.comparing import records, collect_sorted_rows
from versegate.operators import sampling

N_SONGS = 8000


@pytest.fixture(scope="module")
def songs(spark):
    columns = (
        "id AS song_id",
        "concat('song ', id) AS text",
        "int(id % 4 = 0) AS label",
    )
    return spark.range(N_SONGS).selectExpr(*columns)


def test_sample_is_unbiased_across_classes_and_id_ranges(songs):
    sample = records(sampling.stratified_sample(songs, 0.2))
    label_counts = Counter(song["label"] for song in sample)
    range_counts = Counter(4 * song["song_id"] // N_SONGS for song in sample)
    assert is_plausible_sample_size(label_counts[0], 3 * N_SONGS // 4, 0.2)
    assert all(
        is_plausible_sample_size(n, N_SONGS // 4, 0.2)
        for n in (label_counts[1], *range_counts.values())
    )


@pytest.mark.parametrize(
    ("fraction", "kept"), [(None, N_SONGS), (7, N_SONGS), (0, 0), (-1, 0)]
)
def test_fractions_are_clamped(songs, fraction, kept):
    assert sampling.stratified_sample(songs, fraction).count() == kept


def test_smaller_sample_is_subset_of_larger_sample(songs):
    small, large = (
        set(collect_sorted_rows(sampling.sample_to_size(songs, size)))
        for size in (100, 1000)
    )
    assert small < large


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.stratified_sample(df, 0.1),
        lambda df: sampling.with_split(df, seed=3),
        lambda df: sampling.with_batch(df, 5),
        lambda df: sampling.limit_deterministically(df, 50),
        lambda df: sampling.sample_for_smoke_test(df),
    ],
    ids=["sample", "split", "batch", "limit", "trial"],
)
def test_sampling_is_independent_of_partitioning(songs, choose):
    assert collect_sorted_rows(choose(songs)) == collect_sorted_rows(
        choose(songs.repartition(3, "text"))
    )


def test_large_limit_avoids_global_sort(songs, capsys):
    limited_df = sampling.limit_deterministically(
        songs.selectExpr("*", "array(map(1, 2)) AS answers"), 3000
    )
    limited_df.explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert limited_df.count() == 3000


def test_different_seeds_give_different_splits_with_same_ratio(songs):
    split_dfs = [sampling.with_split(songs, seed=seed) for seed in (None, 1, 2)]
    train_sets = [
        frozenset(collect_sorted_rows(df.filter("split = 'train'"))) for df in split_dfs
    ]
    assert len(set(train_sets)) == 3
    assert all(
        is_plausible_sample_size(len(train_set), N_SONGS, 0.8)
        for train_set in train_sets
    )


def test_smoke_test_sample_has_consecutive_positions(songs):
    positions = collect_sorted_rows(
        sampling.sample_for_smoke_test(songs).select("position")
    )
    assert positions == [(position,) for position in range(1, 1001)]
