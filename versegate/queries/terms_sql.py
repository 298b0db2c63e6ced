"""DuckDB SQL equivalents of the token and unhashed term queries."""

from versegate.queries.shared_sql import LOWER_TEXT, TOKENS, words

# Defines ``frequencies``: the counts and inverse document frequency of every training term.
TERM_FREQUENCIES_CTES = f"""{words("train_words", "train_lyrics")}, frequencies AS (
    SELECT token AS term, count(*) AS n_occurrences, count(DISTINCT song_id) AS df,
        if(df < 5, 0, ln(((SELECT count(*) FROM train_lyrics) + 1) / (df + 1))) AS idf
    FROM train_words ANTI JOIN stop_words ON token = word GROUP BY token
)"""

TOKENIZE_LYRICS = rf"""
SELECT song_id, if(body = '' AND text <> '', [], regexp_split_to_array(body, '[ \t-\r]')) AS tokens
FROM (SELECT *, regexp_replace({LOWER_TEXT}, '[ \t-\r]+$', '') AS body FROM songs_raw)
"""

REMOVE_STOP_WORDS = f"""
WITH {words("train_words", "train_lyrics")}
SELECT song_id, coalesce(list(token ORDER BY place) FILTER (word IS NULL), []) AS terms,
    count(word)::INT AS n_removed
FROM train_words LEFT JOIN stop_words ON token = word GROUP BY song_id
"""

TRUNCATE_MODEL_INPUT = f"""
SELECT song_id, array_to_string(tokens[:512], ' ') AS model_input, len(tokens)::INT AS n_tokens,
    len(tokens) > 512 AS truncated
FROM (SELECT song_id, {TOKENS} AS tokens FROM test_lyrics)
"""

WORD_VOCABULARY = f"""
WITH {TERM_FREQUENCIES_CTES}
SELECT term, n_occurrences, df AS n_songs,
    row_number() OVER (ORDER BY n_occurrences DESC, term) - 1 AS term_index
FROM frequencies WHERE n_occurrences >= 10
"""

TERM_IDF = f"WITH {TERM_FREQUENCIES_CTES} SELECT term, df, idf FROM frequencies"

TFIDF_BY_TERM = f"""
WITH {TERM_FREQUENCIES_CTES}, {words("test_words", "test_lyrics")}, counts AS (
    SELECT song_id, token AS term, count(*) AS tf
    FROM test_words ANTI JOIN stop_words ON token = word GROUP BY ALL
)
SELECT song_id, term, tf, coalesce(df, 0) AS df, tf * coalesce(idf, 0) AS tfidf
FROM counts LEFT JOIN frequencies USING (term)
"""
