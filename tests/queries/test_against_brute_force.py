"""Check queries with no SQL equivalent against Python reference implementations or error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.queries.cases import parametrize_queries
from tests.support import brute_force as plain
from tests.support.comparing import assert_same_rows
from versegate.queries import (
    embeddings,
    evaluation,
    inference,
    profiling,
    sampling,
    terms,
    training,
)

DATASETS_WITH_EMPTY = ("small", "odd", "empty")


@pytest.fixture
def buckets_of(stop_words):
    return lambda song: [
        plain.bucket(term) for term in plain.terms(song["text"], stop_words)
    ]


@pytest.fixture
def features_of(read, buckets_of):
    apply_tfidf = plain.fit_tfidf([buckets_of(song) for song in read("train_lyrics")])
    return lambda song: dict(sorted(apply_tfidf(buckets_of(song)).items()))


@parametrize_queries(profiling.approx_corpus_sizes, on=DATASETS_WITH_EMPTY)
def test_corpus_totals_are_exact_and_distinct_counts_within_tolerance(result, read):
    texts = [plain.cleaned(song["text"]) for song in read("songs_raw")]
    texts = [text for text in texts if len(text.split()) >= 5]
    words = " ".join(texts).split()
    assert result == [
        {
            "n_rows": len(texts),
            "n_words": len(words),
            "distinct_texts": pytest.approx(len(set(texts)), rel=0.03),
            "distinct_words": pytest.approx(len(set(words)), rel=0.03),
        }
    ]


@parametrize_queries(profiling.approx_frequent_terms, on=DATASETS_WITH_EMPTY)
def test_finds_all_frequent_terms_with_counts_within_tolerance(
    result, read, stop_words
):
    counts = Counter(
        token for song in read("train_lyrics") for token in plain.tokens(song["text"])
    )
    total = counts.total()
    frequent_tokens = {token for token, n in counts.items() if n >= 0.002 * total}
    assert frequent_tokens <= {row["token"] for row in result}
    for row in result:
        assert counts[row["token"]] >= 0.001 * total
        assert abs(row["n_estimate"] - counts[row["token"]]) <= 0.0005 * total
        assert row["is_stop_word"] == (row["token"] in stop_words)


@parametrize_queries(profiling.partition_balance)
def test_partition_balance_reports_row_counts_and_skew(result, read):
    split_sizes = {split: len(read(f"{split}_lyrics")) for split in ("train", "test")}
    assert {row["split"]: row["n_rows"] for row in result} == split_sizes
    for row in result:
        assert row["skew"] == pytest.approx(
            row["n_largest"] * row["n_partitions"] / row["n_rows"]
        )


@parametrize_queries(evaluation.auc_roc_approx, on=DATASETS_WITH_EMPTY)
def test_approximate_auc_is_close_to_exact_pairwise_auc(result, read):
    predictions = read("run_predictions")
    assert sorted(row["model"] for row in result) == sorted(
        {row["model"] for row in predictions}
    )
    for row in result:
        exact_auc = plain.auc(
            [pred for pred in predictions if pred["model"] == row["model"]]
        )
        assert row["auc_roc"] == pytest.approx(exact_auc, abs=0.003)


@parametrize_queries(sampling.sample_to_target)
def test_sample_to_target_preserves_class_proportions(result, read):
    labels = {song["song_id"]: song["label"] for song in read("train_lyrics")}
    assert all(labels[row["song_id"]] == row["label"] for row in result)
    assert len({(row["target"], row["song_id"]) for row in result}) == len(result)
    sample_counts = Counter((row["target"], row["label"]) for row in result)
    for target in (100, 10_000, 100_000):
        for label, n in Counter(labels.values()).items():
            assert plain.is_plausible_sample_size(
                sample_counts[target, label], n, min(1, target / len(labels))
            )


@parametrize_queries(sampling.sample_by_fraction)
def test_only_split_with_configured_fraction_is_sampled(result, read):
    sample_counts = Counter((row["split"], row["label"]) for row in result)
    for split, fraction in {"train": 0.0252, "test": 1}.items():
        for label, n in Counter(
            song["label"] for song in read(f"{split}_lyrics")
        ).items():
            assert plain.is_plausible_sample_size(
                sample_counts[split, label], n, fraction
            )


@parametrize_queries(terms.hashed_term_counts, on=DATASETS_WITH_EMPTY)
def test_terms_are_counted_per_hash_bucket(result, read, buckets_of):
    expected = [
        {"song_id": song["song_id"], "bucket": bucket, "n_terms": n}
        for song in read("train_lyrics")
        for bucket, n in Counter(buckets_of(song)).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(terms.hashed_tfidf_features, on=DATASETS_WITH_EMPTY)
def test_hashed_tfidf_is_fitted_on_training_set_only(result, read, features_of):
    expected = []
    for split in ("train", "test"):
        for song in read(f"{split}_lyrics"):
            features = features_of(song)
            base_row = {
                "split": split,
                "song_id": song["song_id"],
                "label": song["label"],
            }
            expected.append(
                {**base_row, "buckets": [*features], "weights": [*features.values()]}
            )
    assert_same_rows(result, expected)


@parametrize_queries(training.train_naive_bayes, on=DATASETS_WITH_EMPTY)
def test_naive_bayes_returns_smoothed_log_odds(result, read, features_of):
    class_counts = np.ones(2)
    feature_sums = np.ones((2, plain.N_BUCKETS))
    for song in read("train_lyrics"):
        class_counts[song["label"]] += 1
        for bucket, weight in features_of(song).items():
            feature_sums[song["label"], bucket] += weight
    log_p_clean, log_p_explicit = np.log(
        feature_sums / feature_sums.sum(axis=1, keepdims=True)
    )

    expected = []
    for song in read("test_lyrics"):
        log_ratio = sum(
            weight * (log_p_explicit[b] - log_p_clean[b])
            for b, weight in features_of(song).items()
        )
        log_odds = float(np.log(class_counts[1] / class_counts[0]) + log_ratio)
        base_row = {"song_id": song["song_id"], "label": song["label"]}
        expected.append(
            {**base_row, "prediction": float(log_odds > 0), "log_odds": log_odds}
        )
    assert_same_rows(result, expected)


@parametrize_queries(training.logistic_term_weights)
def test_term_weights_minimize_regularized_loss(result, read, stop_words):
    songs = [
        (set(plain.terms(s["text"], stop_words)), s["label"])
        for s in read("train_lyrics")
    ]
    doc_freqs = Counter(term for song_terms, _ in songs for term in song_terms)
    expected = {term: doc_freq for term, doc_freq in doc_freqs.items() if doc_freq >= 5}
    assert {row["term"]: row["df"] for row in result} == expected | {
        "(intercept)": len(songs)
    }
    assert (
        plain.max_loss_gradient(songs, {row["term"]: row["weight"] for row in result})
        < 1e-4
    )


@parametrize_queries(embeddings.word2vec_vectors, on=DATASETS_WITH_EMPTY)
def test_song_vectors_are_mean_of_learned_word_vectors(result, read, stop_words):
    counts = Counter(
        t for s in read("train_lyrics") for t in plain.terms(s["text"], stop_words)
    )
    words = [row for row in result if row["kind"] == "word"]
    assert {row["item"]: row["n"] for row in words} == {
        t: n for t, n in counts.items() if n >= 10
    }
    vectors = {row["item"]: np.array(row["vector"]) for row in words}
    assert all(
        len(v) == 128 and np.isfinite(v).all() and v.any() for v in vectors.values()
    )

    expected = []
    for song in read("test_lyrics"):
        song_terms = plain.terms(song["text"], stop_words)
        vector_sum = sum(
            (vectors[term] for term in song_terms if term in vectors), np.zeros(128)
        )
        mean = (vector_sum / max(len(song_terms), 1)).tolist()
        base_row = {"kind": "song", "item": str(song["song_id"])}
        expected.append({**base_row, "n": len(song_terms), "vector": mean})
    assert_same_rows([row for row in result if row["kind"] == "song"], expected)


@parametrize_queries(embeddings.remove_common_direction)
def test_removes_projection_onto_first_singular_vector(result, read, token_vectors):
    songs = read("train_lyrics")
    weight = plain.rarity([song["text"] for song in songs])
    pooled = [
        (s, plain.mean_vector(plain.tokens(s["text"]), token_vectors, weight))
        for s in songs
    ]
    pooled = [(song, vector) for song, vector in pooled if vector is not None]
    direction = np.linalg.svd(
        np.stack([vector for _, vector in pooled]), full_matrices=False
    ).Vh[0]
    expected = [
        {
            "song_id": song["song_id"],
            "label": song["label"],
            "removed": float(abs(vector @ direction)),
            "embedding": (vector - (vector @ direction) * direction).tolist(),
        }
        for song, vector in pooled
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


@parametrize_queries(embeddings.encode_by_projection, on=("small",))
def test_projection_preserves_tfidf_cosine_similarity(result, read, stop_words):
    apply_tfidf = plain.fit_tfidf(
        [plain.terms(s["text"], stop_words) for s in read("train_lyrics")]
    )
    weights = {
        s["song_id"]: apply_tfidf(plain.terms(s["text"], stop_words))
        for s in read("test_lyrics")
    }
    n_weighted = {
        song_id: len(song_weights) for song_id, song_weights in weights.items()
    }
    assert {row["song_id"]: row["n_weighted"] for row in result} == n_weighted
    for row in result:
        assert np.linalg.norm(row["embedding"]) == pytest.approx(
            min(row["n_weighted"], 1)
        )

    nonzero_rows = [row for row in result if row["n_weighted"]]
    vocabulary = sorted(set().union(*weights.values()))
    exact = np.array(
        [[weights[r["song_id"]].get(t, 0) for t in vocabulary] for r in nonzero_rows]
    )
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    projected = np.array([row["embedding"] for row in nonzero_rows])
    errors = (projected @ projected.T - exact @ exact.T)[
        np.triu_indices(len(nonzero_rows), 1)
    ]
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.06


@parametrize_queries(inference.batched_inference_append, on=DATASETS_WITH_EMPTY)
def test_batches_are_balanced_and_do_not_affect_scores(result, read, token_vectors):
    heads = read("category_heads")
    songs = read("test_lyrics")
    batch_sizes = Counter(row.pop("batch") for row in result)
    assert set(batch_sizes) <= {1, 2, 3, 4}
    assert all(
        plain.is_plausible_sample_size(batch_sizes[batch], len(songs), 0.25)
        for batch in (1, 2, 3, 4)
    )

    expected = []
    for song in songs:
        vector = plain.mean_vector(plain.tokens(song["text"])[:512], token_vectors)
        logit = max(
            h["bias"] + (0 if vector is None else vector @ h["weights"]) for h in heads
        )
        score = float(1 / (1 + np.exp(-logit)))
        base_row = {"song_id": song["song_id"], "label": song["label"]}
        expected.append({**base_row, "prediction": float(score >= 0.5), "score": score})
    assert_same_rows(result, expected)
