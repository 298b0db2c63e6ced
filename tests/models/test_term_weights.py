import random

import pytest

from tests.support.brute_force import max_loss_gradient
from tests.support.comparing import table, collect_sorted_rows
from versegate.models.term_weights import term_weights


def fit_term_weights(spark, songs, **options) -> dict[str, float]:
    train_df = table(
        spark, "text string, label int", [(" ".join(terms), y) for terms, y in songs]
    )
    return {
        term: weight
        for term, _, weight in collect_sorted_rows(
            term_weights(train_df, [], **options)
        )
    }


def test_converges_for_common_and_rare_terms(spark):
    rng, songs = random.Random(5), []
    for i in range(600):
        common, rare = rng.randrange(3), i % 100
        is_explicit = rng.random() < 0.1 + 0.2 * common + 0.4 * (rare % 2)
        songs.append(({f"common{common}", f"rare{rare}"}, int(is_explicit)))
    weights = fit_term_weights(spark, songs)
    assert len(weights) == 3 + 100 + 1
    assert max_loss_gradient(songs, weights) < 2e-5


@pytest.mark.parametrize(
    "songs",
    [[({"la"}, 1)] * 6, [({"one"}, 1), ({"two"}, 0), ({"three"}, 0)]],
    ids=["one class", "no frequent term"],
)
def test_intercept_alone_fits_degenerate_corpus(spark, songs):
    assert max_loss_gradient(songs, fit_term_weights(spark, songs)) < 1e-5


def test_rejects_vocabulary_exceeding_max_terms(spark, monkeypatch):
    monkeypatch.setattr("versegate.models.term_weights.MAX_TERMS", 1)
    songs = [({"la", "di"}, 1), ({"la"}, 0)] * 5
    with pytest.raises(ValueError, match="at most 1 terms in 5 songs"):
        fit_term_weights(spark, songs)
    assert fit_term_weights(spark, songs, min_df=6).keys() == {"la", "(intercept)"}
