"""Run the training queries with their full settings and evaluate them on held-out songs."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.queries.cases import parametrize_queries
from tests.support import brute_force as plain
from versegate.functions.vectors import l2_normalize_rows
from versegate.queries import embeddings, training

pytestmark = pytest.mark.slow

SMALL, LARGE = ("small",), ("large",)
OUTCOMES = ("tp", "fp", "fn", "tn")


@pytest.fixture
def held_out(read) -> dict[int, int]:
    """Return the test set labels, keyed by song ID."""
    return {song["song_id"]: song["label"] for song in read("test_lyrics")}


@pytest.fixture
def encoded(read, held_out) -> set[int]:
    """Return the IDs of test songs with a valid precomputed embedding."""

    def has_valid_embedding(sentences) -> bool:
        vector = (sentences and sentences[0] or {}).get("embeddings") or []
        return (
            len(vector) == 512
            and None not in vector
            and all(map(math.isfinite, vector))
        )

    valid_ids = {
        r["song_id"]
        for r in read("lyric_encodings")
        if has_valid_embedding(r["sentence_embeddings"])
    }
    return valid_ids & held_out.keys()


@pytest.fixture
def poolable(read, token_vectors) -> set[int]:
    """Return the IDs of test songs with at least one in-vocabulary token."""
    songs = read("test_lyrics")
    return {
        s["song_id"]
        for s in songs
        if any(t in token_vectors for t in plain.tokens(s["text"]))
    }


def assert_ranks_well(predictions, held_out, song_ids, cut=0.5):
    expected = [(song_id, held_out[song_id]) for song_id in sorted(song_ids)]
    assert sorted((row["song_id"], row["label"]) for row in predictions) == expected
    assert all(row["prediction"] == float(row["score"] > cut) for row in predictions)
    assert plain.auc(predictions) >= 0.7


@parametrize_queries(training.compare_tfidf_classifiers, on=SMALL)
def test_five_classifiers_are_compared_on_full_test_set(result, held_out):
    high_auc_models = {row["model"] for row in result if (row["auc_roc"] or 0) >= 0.7}
    null_auc_models = {row["model"] for row in result if row["auc_roc"] is None}
    assert high_auc_models == {"naive_bayes", "logistic_regression", "random_forest"}
    assert null_auc_models == {"linear_svm", "boosted_trees"}
    for row in result:
        assert sum(row[name] for name in OUTCOMES) == row["n_test"] == len(held_out)
        assert row["tp"] + row["fn"] == row["n_explicit"] == sum(held_out.values())
        assert (row["f1_not_explicit"], row["f1_explicit"]) == pytest.approx(
            plain.per_class_f1(row)
        )
        assert row["f1_weighted"] == pytest.approx(plain.weighted_f1(row))
        assert row["f1_macro"] >= 0.6 or row["model"] == "random_forest"


@parametrize_queries(
    training.train_boosted_trees,
    training.train_random_forest,
    training.train_logistic_regression,
    training.train_word2vec_mlp,
    on=SMALL,
)
def test_term_based_models_score_every_song(result, held_out):
    assert_ranks_well(result, held_out, held_out)


@parametrize_queries(training.train_linear_svm, on=SMALL)
def test_linear_svm_returns_signed_margins(result, held_out):
    assert_ranks_well(result, held_out, held_out, cut=0)


@parametrize_queries(training.train_sentence_encoder_mlp, on=SMALL)
def test_sentence_encoder_mlp_scores_songs_with_valid_embeddings(
    result, held_out, encoded
):
    assert_ranks_well(result, held_out, encoded)


@parametrize_queries(
    training.train_pooled_token_mlp, training.train_tuned_encoder_mlp, on=SMALL
)
def test_token_vector_mlps_score_songs_with_known_tokens(result, held_out, poolable):
    assert_ranks_well(result, held_out, poolable)


@parametrize_queries(
    training.train_sampled_deep_classifier, on=("small", "odd", "empty")
)
def test_sampled_classifier_predicts_hard_labels_for_all_encoded_test_songs(
    result, encoded
):
    assert sorted(row["song_id"] for row in result) == sorted(encoded)
    for row in result:
        assert row["prediction_str"] in ("0", "1")
        assert row["score"] == row["prediction"] == float(row["prediction_str"])


@parametrize_queries(training.compare_representations, on=("odd",))
def test_representations_are_compared_on_common_test_subset(result, encoded, poolable):
    assert [row["representation"] for row in result] == [
        "word2vec",
        "encoder",
        "pooled",
        "tuned",
    ]
    for row in result:
        assert (
            sum(row[name] for name in OUTCOMES)
            == row["n_test"]
            == len(encoded & poolable)
        )
        assert row["f1_weighted"] == pytest.approx(plain.weighted_f1(row))
        assert row["f1_gain"] == pytest.approx(
            row["f1_weighted"] - result[0]["f1_weighted"]
        )


@parametrize_queries(training.sample_size_tradeoff)
def test_training_on_full_corpus_outperforms_small_sample(result, read, held_out):
    fractions = {"small": 0.0252, "fifth": 0.2, "full": 1}
    assert [row["sample_name"] for row in result] == list(fractions)
    for row, fraction in zip(result, fractions.values()):
        assert plain.is_plausible_sample_size(
            row["n_train"], len(read("train_lyrics")), fraction
        )
        assert sum(row[name] for name in OUTCOMES) == row["n_test"] == len(held_out)
        assert row["f1_weighted"] == pytest.approx(plain.weighted_f1(row))
    assert result[-1]["f1_weighted"] > result[0]["f1_weighted"]


@parametrize_queries(training.classify_raw_songs, on=SMALL)
def test_classifies_all_raw_songs_meeting_min_word_count(result, read):
    eligible_songs = [
        s for s in read("songs_raw") if len(plain.cleaned(s["text"]).split()) >= 5
    ]
    assert Counter(row["song_id"] for row in result) == Counter(
        s["song_id"] for s in eligible_songs
    )
    assert any(row["label"] is None for row in result)
    assert plain.auc(result) >= 0.7


@parametrize_queries(
    training.rescore_saved_text_model, training.rescore_saved_embedding_model, on=SMALL
)
def test_confusion_matrix_is_unchanged_after_save_and_load(result):
    cells = {(row["label"], row["prediction"]): row for row in result}
    assert sorted(cells) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    for (label, _), row in cells.items():
        assert row["n_songs"] == row["n_before"]
        assert row["support"] == cells[label, 0]["n_songs"] + cells[label, 1]["n_songs"]
    recalls = [
        cells[label, label]["n_songs"] / cells[label, label]["support"]
        for label in (0, 1)
    ]
    assert sum(recalls) / 2 >= 0.6


@parametrize_queries(embeddings.word2vec_vectors, on=LARGE)
def test_explicit_words_are_more_similar_to_each_other_than_to_clean_words(
    result, read
):
    word_vectors = {
        row["item"]: row["vector"] for row in result if row["kind"] == "word"
    }

    def get_unit_vectors(label_name: str) -> np.ndarray:
        terms = {
            (r["term"] or "").lower()
            for r in read("label_terms")
            if r["label_name"] == label_name
        }
        return l2_normalize_rows(
            np.array([word_vectors[term] for term in terms & word_vectors.keys()])
        )

    explicit = get_unit_vectors("explicit")
    clean = get_unit_vectors("clean")
    intra_class_similarities = (explicit @ explicit.T)[
        np.triu_indices(len(explicit), 1)
    ]
    assert intra_class_similarities.mean() - (explicit @ clean.T).mean() >= 0.1


@parametrize_queries(training.train_sampled_deep_classifier, on=LARGE)
def test_sampled_classifier_meets_macro_recall_threshold(result):
    hits_by_class = [
        [row["prediction"] == label for row in result if row["label"] == label]
        for label in (0, 1)
    ]
    assert np.mean([np.mean(hits) for hits in hits_by_class]) >= 0.65


@parametrize_queries(
    training.compare_representations, training.sample_size_tradeoff, on=LARGE
)
def test_full_corpus_models_meet_weighted_f1_threshold(result):
    full_corpus_rows = [
        row for row in result if row.get("sample_name", "full") == "full"
    ]
    assert full_corpus_rows and all(
        plain.weighted_f1(row) >= 0.75 for row in full_corpus_rows
    )


@parametrize_queries(training.select_word2vec_settings, on=LARGE)
def test_selects_best_word2vec_hyperparameters(result, read, stop_words):
    def is_in_train_split(song: dict) -> bool:
        return int(hashlib.md5(song["text"].encode()).hexdigest()[:8], 16) % 100 < 80

    train_songs = list(filter(is_in_train_split, read("train_lyrics")))
    counts = Counter(
        t for s in train_songs for t in plain.tokens(s["text"]) if t not in stop_words
    )
    for row, (vector_size, min_count) in zip(
        result, [(64, 20), (128, 10), (128, 5)], strict=True
    ):
        n_terms = sum(n >= min_count for n in counts.values())
        assert (row["n_terms"], row["n_weights"]) == (n_terms, n_terms * vector_size)
        assert (
            row["n_fit"]
            == len(train_songs)
            == len(read("train_lyrics")) - row["n_held_out"]
        )
        assert row["chosen"] == (row is max(result, key=plain.weighted_f1))
    assert max(row["f1_weighted"] for row in result) >= 0.75


@parametrize_queries(training.score_newly_encoded_songs, on=SMALL)
def test_every_raw_row_has_score_or_skip_reason(result, read):
    def get_expected_status(text: str | None) -> str:
        is_short = len(plain.cleaned(text).split()) < 5
        return "no_text" if text is None else "too_short" if is_short else "scored"

    expected = Counter(
        (song["song_id"], get_expected_status(song["text"]))
        for song in read("songs_raw")
    )
    assert Counter((row["song_id"], row["status"]) for row in result) == expected
    assert all((row["score"] is None) == (row["status"] != "scored") for row in result)
    assert plain.auc([row for row in result if row["status"] == "scored"]) >= 0.7
