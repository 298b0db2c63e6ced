import numpy as np
import pytest

from tests.support import planted
from tests.support.comparing import table, collect_sorted_rows
from versegate.functions.vectors import l2_normalize_rows
from versegate.models.word_vectors import SkipGram, train_word_vectors


@pytest.fixture(scope="module")
def train(spark):
    texts = [
        (f"{text} rare" if n < 7 else text,)
        for n, text, _ in planted.songs(range(1500))
    ]
    return table(spark, "text string", texts)


def test_word_vectors_cluster_by_class(train):
    tokens, _, vectors = zip(
        *collect_sorted_rows(train_word_vectors(train, ["the", "unheard"]))
    )
    assert set(tokens) == {*planted.EXPLICIT_WORDS, *planted.CLEAN_WORDS}

    unit_vectors = l2_normalize_rows(np.array(vectors))
    is_explicit = np.isin(tokens, planted.EXPLICIT_WORDS)
    for similarities, label in zip(unit_vectors @ unit_vectors.T, is_explicit):
        assert (
            similarities[is_explicit == label].min()
            > similarities[is_explicit != label].max()
        )


def test_settings_control_vocabulary_and_vector_size(train):
    vectors_df = train_word_vectors(
        train, [], SkipGram(size=8, min_count=7, partitions=1)
    )
    ((_, count, vector),) = collect_sorted_rows(vectors_df.filter("token = 'rare'"))
    assert (count, len(vector)) == (7, 8) and any(vector)


def test_rejects_model_too_large_for_one_task(train):
    with pytest.raises(ValueError, match="Raise the minimum count"):
        train_word_vectors(train, [], SkipGram(size=10**8))
