"""DuckDB reference SQL for the output of an uninterrupted ingestion and preparation run."""

from versegate.queries.preparation_sql import INGEST_SONG_CSV
from versegate.queries.shared_sql import cleaning_ctes

RESUME_AFTER_STOP = rf"""
WITH ingested AS (
    SELECT text, explicit,
        if(regexp_full_match(song_id, '\s*[+-]?\d+\s*'), try_cast(song_id AS BIGINT), NULL)
            AS song_id
    FROM ({INGEST_SONG_CSV})
), {cleaning_ctes("ingested")}
SELECT text, label, split FROM corpus
"""
