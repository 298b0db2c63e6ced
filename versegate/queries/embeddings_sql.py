"""DuckDB reference SQL for the queries on stored and pooled embeddings."""

from versegate.queries.shared_sql import PREPARED_CTE, TOKENS, mean_vectors_cte, words

EXTRACT_SENTENCE_EMBEDDINGS = """
SELECT song_id, sentence_embeddings[1].embeddings AS embeddings,
    len(sentence_embeddings[1].embeddings)::INT AS dimension
FROM lyric_encodings
"""

EMBEDDING_DIMENSION_AUDIT = f"""
WITH {PREPARED_CTE}, flat AS ({EXTRACT_SENTENCE_EMBEDDINGS}), measured AS (
    SELECT split, label, coalesce(dimension, -1) AS dimension
    FROM prepared LEFT JOIN flat USING (song_id)
)
SELECT *, count(*) AS n_songs, dimension = 512 AS accepted FROM measured GROUP BY ALL
"""

BUILD_FEATURE_TABLES = f"""
WITH {PREPARED_CTE}, flat AS ({EXTRACT_SENTENCE_EMBEDDINGS})
SELECT split, song_id, label, embeddings::DOUBLE[] AS features
FROM prepared JOIN flat USING (song_id)
WHERE dimension = 512 AND len(list_filter(embeddings, lambda number: isfinite(number))) = 512
"""

MEAN_POOL_TOKEN_VECTORS = f"""
WITH {words("train_words", "train_lyrics")}, {mean_vectors_cte("pooled", "train_words")}
SELECT song_id, label, len({TOKENS})::INT AS n_tokens, coalesce(n_known, 0) AS n_known,
    vector::FLOAT[] AS embedding
FROM train_lyrics LEFT JOIN pooled USING (song_id)
"""

WEIGHTED_POOL_TOKEN_VECTORS = f"""
WITH {words("train_words", "train_lyrics")}, {words("test_words", "test_lyrics")}, shares AS (
    SELECT token, count(*) / sum(count(*)) OVER () AS share FROM train_words GROUP BY token
), weighted AS (
    SELECT song_id, token, 0.001 / (0.001 + coalesce(share, 0)) AS rarity
    FROM test_words LEFT JOIN shares USING (token)
), {mean_vectors_cte("pooled", "weighted", weight="rarity")}
SELECT song_id, label, coalesce(n_known, 0) AS n_known, vector AS embedding
FROM test_lyrics LEFT JOIN pooled USING (song_id)
"""
