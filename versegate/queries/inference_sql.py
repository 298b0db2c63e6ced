"""DuckDB reference SQL for the decision rules and training-free detectors."""

from versegate.queries.shared_sql import (
    CLASSIFICATION_METRICS,
    CONFUSION_COUNTS,
    mean_vectors_cte,
    ranking_metrics_ctes,
    safe_divide,
    words,
)

_CATEGORIES = ["obscene", "insult", "severe_toxic", "identity_hate", "threat", "toxic"]


def _parse_number_sql(key: str) -> str:
    raw_value = f"annotations[1].metadata['{key}']"
    is_decimal = (
        rf"regexp_full_match({raw_value}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    parsed_value = f"try_cast({raw_value} AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({parsed_value}), {parsed_value}, NULL)"


def _quality_summary_sql(decisions_sql: str) -> str:
    return f"""
WITH decisions AS (SELECT 'only' AS model, * FROM ({decisions_sql})), {ranking_metrics_ctes("decisions")}
SELECT {CLASSIFICATION_METRICS}, (SELECT auc_roc FROM ranking) AS auc_roc FROM (SELECT {CONFUSION_COUNTS} FROM decisions)
"""


def category_probabilities(songs_table: str) -> str:
    """Build the ``probabilities`` CTE, with one ``probability`` per song and ``category`` head."""
    return f"""{words("all_words", songs_table)},
model_input AS (SELECT * FROM all_words WHERE place <= 512),
{mean_vectors_cte("pooled", "model_input")},
probabilities AS (
    SELECT song_id, head.category,
        1 / (1 + exp(-head.bias - coalesce(list_dot_product(head.weights::DOUBLE[], vector), 0)))
        AS probability
    FROM (
        SELECT song_id, vector, unnest((SELECT list(category_heads) FROM category_heads)) AS head
        FROM {songs_table} LEFT JOIN pooled USING (song_id)
    )
)"""


ZERO_SHOT_DECISIONS = f"""
SELECT song_id, label, if(annotations[1].result = 'explicit', 1, 0)::DOUBLE AS prediction,
    annotations[1].result AS prediction_str, coalesce({_parse_number_sql("explicit")}, 0.5) AS score
FROM class_annotations WHERE model = 'zero_shot'
"""

BINARY_TOXICITY_DECISIONS = f"""
SELECT song_id, label, if(lower(annotations[1].result) = 'toxic', 1, 0)::DOUBLE AS prediction,
    lower(annotations[1].result) AS prediction_str,
    coalesce({_parse_number_sql("toxic")}, {_parse_number_sql("toxicity")}, prediction) AS score
FROM class_annotations WHERE model = 'toxicity'
"""

TOXIC_THRESHOLD_DECISIONS = f"""
SELECT song_id, label, if(score >= 0.5, 1, 0)::DOUBLE AS prediction,
    lower(annotations[1].result) AS prediction_str,
    if(score >= 0.5, {_CATEGORIES}[list_position(scores, score)], 'clean_below_threshold')
        AS trigger_label,
    score
FROM (
    SELECT *, [{", ".join(f"coalesce({_parse_number_sql(name)}, 0)" for name in _CATEGORIES)}] AS scores,
        list_max(scores) AS score
    FROM class_annotations WHERE model = 'categories'
)
"""

INFER_ZERO_SHOT = _quality_summary_sql(ZERO_SHOT_DECISIONS)
INFER_BINARY_TOXICITY = _quality_summary_sql(BINARY_TOXICITY_DECISIONS)
INFER_TOXIC_THRESHOLD = _quality_summary_sql(TOXIC_THRESHOLD_DECISIONS)

TRIGGER_LABEL_BREAKDOWN = f"""
SELECT trigger_label, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_explicit,
    count(*) FILTER (label = 0) AS n_clean, avg(score) AS mean_score
FROM ({TOXIC_THRESHOLD_DECISIONS}) GROUP BY trigger_label
"""

TOXIC_THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT label, score, unnest(range(5, 100, 5))::INT AS percent
    FROM (SELECT label, score FROM ({TOXIC_THRESHOLD_DECISIONS}) UNION ALL SELECT NULL, NULL)
), counts AS (
    SELECT percent, {CONFUSION_COUNTS}
    FROM (SELECT *, (score >= percent / 100)::INT AS prediction FROM trials) GROUP BY percent
)
SELECT *, {safe_divide("tp", "tp + fp")} AS precision_explicit,
    {safe_divide("tp", "tp + fn")} AS recall_explicit,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_explicit
FROM counts
"""

DETECTOR_AGREEMENT = f"""
WITH decisions AS (
    SELECT 1 AS detector, song_id, label, prediction FROM ({ZERO_SHOT_DECISIONS})
    UNION ALL SELECT 2, song_id, label, prediction FROM ({BINARY_TOXICITY_DECISIONS})
    UNION ALL SELECT 3, song_id, label, prediction FROM ({TOXIC_THRESHOLD_DECISIONS})
), songs AS (
    SELECT coalesce(max(verdict) FILTER (detector = 1), 'missing') AS zero_shot,
        coalesce(max(verdict) FILTER (detector = 2), 'missing') AS toxicity,
        coalesce(max(verdict) FILTER (detector = 3), 'missing') AS categories,
        bool_or(label = 1) AS is_explicit
    FROM (SELECT *, if(prediction = 1, 'explicit', 'clean') AS verdict FROM decisions)
    GROUP BY song_id
)
SELECT zero_shot, toxicity, categories, count(*) AS n_songs,
    count(*) FILTER (is_explicit) AS n_explicit
FROM songs GROUP BY ALL
"""

ZERO_SHOT_BY_SIMILARITY = f"""
WITH {words("test_words", "test_lyrics")}, {mean_vectors_cte("pooled", "test_words")},
listed AS (SELECT DISTINCT label_name, lower(term) AS token FROM label_terms),
{mean_vectors_cte("described", "listed", key="label_name")},
directed AS (SELECT * FROM described WHERE list_dot_product(vector, vector) > 0),
cosines AS (
    SELECT song_id,
        list_cosine_similarity(vector, (SELECT vector FROM directed WHERE label_name = 'explicit'))
            AS e,
        list_cosine_similarity(vector, (SELECT vector FROM directed WHERE label_name = 'clean'))
            AS c
    FROM pooled WHERE list_dot_product(vector, vector) > 0
)
SELECT song_id, label, if(e >= c, 1, 0)::DOUBLE AS prediction,
    CASE WHEN e >= c THEN 'explicit' WHEN e < c THEN 'clean' END AS prediction_str,
    coalesce(exp(e) / (exp(e) + exp(c)), 0.5) AS score
FROM test_lyrics LEFT JOIN cosines USING (song_id)
"""

LEXICON_THRESHOLD_DECISIONS = f"""
WITH {words("test_words", "test_lyrics")}, model_input AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS n FROM test_words WHERE place <= 512
), listed AS (
    SELECT DISTINCT label_name, list_position({_CATEGORIES}, label_name) AS priority,
        lower(term) AS token
    FROM label_terms WHERE priority IS NOT NULL
), highest AS (
    SELECT DISTINCT ON (song_id) song_id, label_name, count(*) / any_value(n) AS share
    FROM model_input JOIN listed USING (token)
    GROUP BY song_id, label_name, priority ORDER BY song_id, share DESC, priority
)
SELECT song_id, label, if(share >= 0.02, 1, 0)::DOUBLE AS prediction,
    if(share >= 0.02, label_name, 'clean_below_threshold') AS trigger_label,
    coalesce(share, 0) AS score
FROM test_lyrics LEFT JOIN highest USING (song_id)
"""

SCORE_WITH_SUPPLIED_MODEL = f"""
WITH {category_probabilities("test_lyrics")} SELECT * FROM probabilities
"""
