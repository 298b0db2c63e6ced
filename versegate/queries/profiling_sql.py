"""DuckDB SQL equivalents of the profiling queries that have exact results."""

from versegate.queries.shared_sql import LABEL, PREPARED_CTE, TOKENS, cleaning_ctes

_RAW_COLUMNS = ("song_id", "artist", "title", "genre", "text", "explicit", "added_at")

PROFILE_RAW_SONGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, count(*) AS n_rows,
        count(*) - count({name}) AS n_null FROM songs_raw"""
    for position, name in enumerate(_RAW_COLUMNS, start=1)
)

NORMALIZE_LABEL_SPELLINGS = f"""
SELECT explicit AS spelling, {LABEL} AS label, count(*) AS n_rows FROM songs_raw GROUP BY explicit
"""

LABEL_DISTRIBUTION = f"""
WITH {PREPARED_CTE}
SELECT split, label, count(*) AS n_songs,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT split, label FROM prepared UNION ALL SELECT 'all', label FROM prepared)
GROUP BY split, label
"""

LABEL_DISTRIBUTION_BY_ARTIST = f"""
WITH {cleaning_ctes()}
SELECT artist, count(*) AS n_rows,
    count(DISTINCT clean_text) FILTER (n_words >= 5 AND label IS NOT NULL) AS n_texts,
    count(DISTINCT clean_text) FILTER (n_words >= 5 AND label = 1) AS n_explicit,
    n_explicit / nullif(n_texts, 0) AS explicit_share
FROM cleaned GROUP BY artist
"""

APPROX_TOKEN_LENGTH_QUANTILES = f"""
WITH classes AS (
    SELECT label, list_sort(list(len({TOKENS})::INT)) AS lengths FROM train_lyrics GROUP BY label
)
SELECT label, percent, len(lengths) AS n_songs, lengths[(n_songs * percent + 99) // 100] AS n_tokens
FROM (SELECT *, unnest([1, 25, 50, 75, 95, 99]) AS percent FROM classes)
"""

TOKEN_VECTOR_COVERAGE = f"""
WITH {PREPARED_CTE}, running AS (SELECT split, label, unnest({TOKENS}) AS word FROM prepared)
SELECT split, label, count(*) AS n_tokens, count(token) AS n_known,
    count(DISTINCT word) AS n_distinct, count(DISTINCT token) AS n_distinct_known,
    n_known / n_tokens AS coverage
FROM running LEFT JOIN token_vectors ON word = token GROUP BY split, label
"""
