import random

import numpy as np
import pytest

from tests.support.comparing import (
    assert_same_rows,
    records,
    table,
    collect_sorted_rows,
)
from versegate.operators.pooling import Pooling, TokenVectors, first_singular_vector

VECTORS = {f"w{i}": np.array([i, 1.0, -i / 4]) for i in range(30)}
BROADCAST_AND_BLOCK_MODES = pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "blocks"]
)


@pytest.fixture(scope="module")
def songs() -> list[list[str] | None]:
    rng = random.Random(3)
    words = [*VECTORS, "unknown"]
    random_songs = [rng.choices(words, k=rng.randrange(1, 40)) for _ in range(60)]
    return [None, [], ["unknown"], *[["w1", "w1", "w2"]] * 30, *random_songs]


@pytest.mark.parametrize("unknown_as_zero", [False, True])
@BROADCAST_AND_BLOCK_MODES
def test_pooling_returns_weighted_mean(
    spark, songs, max_broadcast_bytes, unknown_as_zero
):
    rows = [
        (token, vector.tolist(), 1 / len(token)) for token, vector in VECTORS.items()
    ]
    vectors_df = table(spark, "token string, vector array<float>, weight double", rows)
    vectors = TokenVectors(vectors_df, 3, max_broadcast_bytes, songs_per_block=7)
    texts = (None if song is None else " ".join(song) for song in songs)
    texts_df = table(spark, "id int, text string", enumerate(texts))

    expected = []
    for song_id, tokens in enumerate(song or [] for song in songs):
        known_tokens = [token for token in tokens if token in VECTORS]
        weighted_sum = sum(
            (VECTORS[token] / len(token) for token in known_tokens), np.zeros(3)
        )
        mean = weighted_sum / max(len(tokens if unknown_as_zero else known_tokens), 1)
        counts = {
            "n_tokens": len(tokens),
            "n_known": len(known_tokens),
            "n_distinct": len(set(known_tokens)),
        }
        pooled = mean.tolist() if known_tokens or unknown_as_zero else None
        expected.append({"id": song_id, **counts, "pooled": pooled})
    pooling = Pooling(unknown_as_zero=unknown_as_zero)
    assert_same_rows(records(vectors.pool(texts_df, pooling)), expected)


@BROADCAST_AND_BLOCK_MODES
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (Pooling(), (5, 4, 2, [3.0])),
        (Pooling(max_tokens=2), (2, 2, 2, [2.0])),
        (Pooling(stop_words=["the"]), (4, 3, 1, [4.0])),
    ],
    ids=["all tokens", "the first two", "no stop words"],
)
def test_tokenization_splits_on_ascii_whitespace_and_ignores_case(
    spark, max_broadcast_bytes, how, expected
):
    vectors_df = table(
        spark, "token string, vector array<double>", [("the", [0.0]), ("é", [4.0])]
    )
    texts_df = table(spark, "text string", [(" \n The \x0b\tÉ\r\né\fé\xa0é  é ",)] * 20)
    assert (
        collect_sorted_rows(
            TokenVectors(vectors_df, 1, max_broadcast_bytes).pool(texts_df, how)
        )
        == [expected] * 20
    )


@BROADCAST_AND_BLOCK_MODES
@pytest.mark.parametrize(("text", "n_tokens"), [("all unknown", 2), ("", 0), (None, 0)])
def test_pooling_handles_batch_without_known_tokens(
    spark, max_broadcast_bytes, text, n_tokens
):
    vectors_df = table(
        spark, "token string, vector array<float>, weight double", [("a", [1.0], 1.0)]
    )
    texts_df = table(spark, "text string", [(text,)])
    pooled_df = TokenVectors(vectors_df, 1, max_broadcast_bytes).pool(texts_df)
    assert collect_sorted_rows(pooled_df) == [(n_tokens, 0, 0, None)]


@BROADCAST_AND_BLOCK_MODES
def test_binary_vector_bits_are_decoded_as_signs(spark, max_broadcast_bytes):
    vectors_df = table(
        spark, "token string, vector binary", [("a", b"\xf0"), ("b", b"\xcc")]
    )
    texts_df = table(spark, "text string", [("a b",), ("c",)])
    pooled_df = (
        TokenVectors(vectors_df, 8, max_broadcast_bytes).pool(texts_df).select("pooled")
    )
    assert collect_sorted_rows(pooled_df) == [(None,), ([1, 1, 0, 0, 0, 0, -1, -1],)]


def test_first_singular_vector_matches_numpy_svd(spark):
    matrix = np.random.default_rng(0).normal(0.3, 1, (200, 6))
    df = table(spark, "v array<double>", [(None,), *zip(matrix.tolist())]).repartition(
        4
    )
    assert abs(
        first_singular_vector(df, "v") @ np.linalg.svd(matrix).Vh[0]
    ) == pytest.approx(1)
    assert first_singular_vector(df.filter("v IS NULL"), "v") is None
