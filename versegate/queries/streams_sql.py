"""Expected results of the streaming jobs, as DuckDB SQL batch queries over the full tables."""

from versegate.queries.evaluation_sql import VALID_PREDICTIONS_CTE
from versegate.queries.inference_sql import (
    TOXIC_THRESHOLD_DECISIONS,
    category_probabilities,
)
from versegate.queries.preparation_sql import ETL_TRAIN_TEST, INGEST_SONG_CSV
from versegate.queries.shared_sql import (
    LABEL,
    CONFUSION_COUNTS,
    cleaning_ctes,
    safe_divide,
)

STREAM_INGEST_CSV = INGEST_SONG_CSV
STREAM_ETL_CORPUS = ETL_TRAIN_TEST

STREAM_DAILY_LABEL_COUNTS = f"""
SELECT day, count(*) FILTER (label = 1) AS n_explicit, count(*) FILTER (label = 0) AS n_clean,
    count(*) FILTER (label IS NULL) AS n_unlabelled, avg(label) AS explicit_share
FROM (SELECT added_at::DATE AS day, {LABEL} AS label FROM songs_raw WHERE added_at IS NOT NULL)
GROUP BY day
"""

STREAM_TOXIC_ALERTS = f"""
SELECT song_id, trigger_label, max(score) AS max_score
FROM ({TOXIC_THRESHOLD_DECISIONS}) WHERE score >= 0.5 GROUP BY ALL
"""

STREAM_SCORE_NEW_SONGS = f"""
WITH {cleaning_ctes()}, arrivals AS MATERIALIZED (
    SELECT row_number() OVER () AS song_id, song_id AS catalogue_id, clean_text AS text
    FROM cleaned WHERE n_words >= 5
), {category_probabilities("arrivals")}, highest AS (
    SELECT song_id, max(probability) AS score FROM probabilities GROUP BY song_id
)
SELECT catalogue_id AS song_id, if(score >= 0.5, 1, 0)::DOUBLE AS prediction, score
FROM arrivals JOIN highest USING (song_id)
"""

STREAM_RUNNING_METRICS = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_explicit
FROM (SELECT model, {CONFUSION_COUNTS} FROM decided GROUP BY model)
"""
