"""DuckDB SQL equivalents of the preparation queries."""

from versegate.queries.shared_sql import cleaning_ctes

# Defines ``records``: one row per CSV record, excluding headers, with its unquoted ``fields``.
CSV_RECORDS_CTE = r"""records AS (
    SELECT file_id, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (
        SELECT file_id, unnest(list_filter(
            regexp_extract_all(content || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
            lambda line: line <> ''
        )[2:]) AS record
        FROM song_csv_files
    )
)"""

INGEST_SONG_CSV = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id, fields[1] AS song_id, fields[2] AS artist, fields[3] AS title, fields[4] AS genre,
    fields[5] AS text, fields[6] AS explicit
FROM records WHERE len(fields) <= 6
"""

CSV_BAD_RECORD_REPORT = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id, count(fields) AS n_records,
    count(*) FILTER (len(fields) = 6) AS n_complete,
    count(*) FILTER (len(fields) < 6) AS n_padded,
    count(*) FILTER (len(fields) > 6) AS n_skipped
FROM song_csv_files LEFT JOIN records USING (file_id) GROUP BY file_id
"""

ETL_TRAIN_TEST = f"WITH {cleaning_ctes()} SELECT * FROM corpus"

PREPARED_SPLIT_COUNTS = f"""
WITH {cleaning_ctes()} SELECT split, label, count(*) AS n_songs FROM corpus GROUP BY ALL
"""

CLEAN_LYRICS = f"""
WITH {cleaning_ctes()} SELECT song_id, clean_text, n_words, n_words >= 5 AS long_enough FROM cleaned
"""

DEDUP_CLEAN_LYRICS = f"""
WITH {cleaning_ctes()}, copies AS (
    SELECT text, count(*) AS n_rows, count(DISTINCT label) = 2 AS conflict FROM usable GROUP BY text
)
SELECT text, song_id, label, n_rows, conflict FROM corpus JOIN copies USING (text)
"""

ETL_DROP_REASONS = f"""
WITH {cleaning_ctes()}, judged AS (
    SELECT CASE
        WHEN text IS NULL OR explicit IS NULL THEN 'null_field'
        WHEN label IS NULL THEN 'unknown_label'
        WHEN n_words < 5 THEN 'too_short'
        WHEN row_number() OVER (PARTITION BY clean_text, label IS NULL) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS outcome FROM cleaned
), outcomes AS (
    SELECT unnest(['null_field', 'unknown_label', 'too_short', 'duplicate', 'kept']) AS outcome
)
SELECT outcome, count(judged.outcome) AS n_rows
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

MERGE_NEW_SONGS = f"""
WITH {cleaning_ctes()}, first_load AS (
    SELECT DISTINCT ON (text) text, song_id AS first_id, label AS first_label
    FROM usable WHERE added_at < TIMESTAMP '2024-03-01' ORDER BY text, song_id, label
)
SELECT text, song_id, label, CASE
    WHEN first_id IS NULL THEN 'inserted'
    WHEN first_id = song_id AND first_label = label THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM corpus LEFT JOIN first_load USING (text)
"""
