"""DuckDB reference SQL for the exact evaluation queries."""

from versegate.queries.shared_sql import (
    CLASSIFICATION_METRICS,
    CONFUSION_COUNTS,
    PREPARED_CTE,
    TOKENS,
    ranking_metrics_ctes,
    safe_divide,
)

VALID_PREDICTIONS_CTE = """decided AS (
    SELECT * FROM run_predictions WHERE label IN (0, 1) AND prediction IN (0, 1)
)"""

CONFUSION_MATRIX = f"""
SELECT model, unnest([1, 0, 1, 0]) AS label, unnest([1, 1, 0, 0]) AS prediction,
    unnest([tp, fp, fn, tn]) AS n_rows
FROM (SELECT model, {CONFUSION_COUNTS} FROM run_predictions GROUP BY model)
"""

CLASSIFICATION_REPORT = f"""
WITH {VALID_PREDICTIONS_CTE}, sides AS (
    SELECT model, unnest(['Clean', 'Explicit']) AS line, unnest([tn, tp]) AS hits,
        unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM (SELECT model, {CONFUSION_COUNTS} FROM decided GROUP BY model)
), classes AS (
    SELECT model, line, {safe_divide("hits", "predicted")} AS p, {safe_divide("hits", "support")} AS r,
        {safe_divide("2 * p * r", "p + r")} AS f1, support
    FROM sides
)
SELECT model, line, p AS precision, r AS recall, f1, support FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model
"""

AUC_ROC_EXACT = f"""
WITH {ranking_metrics_ctes("run_predictions")}
SELECT model, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc_roc
FROM (SELECT DISTINCT model FROM run_predictions) LEFT JOIN ranking USING (model)
"""

ROC_CURVE = f"""
WITH {ranking_metrics_ctes("run_predictions")}
SELECT model, row_number() OVER falling AS point, score AS threshold,
    (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
    sum(pos) OVER falling / nullif(sum(pos) OVER whole, 0) AS tpr,
    sum(neg) OVER falling / nullif(sum(neg) OVER whole, 0) AS fpr
FROM per_score
WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY score DESC)
"""

BEST_F1_THRESHOLDS = f"""
SELECT DISTINCT ON (model) *, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_explicit
FROM (
    SELECT model, threshold, tp, fp, max(tp) OVER whole - tp AS fn, max(fp) OVER whole - fp AS tn
    FROM ({ROC_CURVE}) WINDOW whole AS (PARTITION BY model)
) ORDER BY model, f1_explicit DESC, threshold DESC
"""

ACCURACY_BY_LYRIC_LENGTH = f"""
WITH {VALID_PREDICTIONS_CTE}, {PREPARED_CTE}, bands AS (
    SELECT song_id, if(len({TOKENS}) > 512, 'over_512', 'up_to_512') AS band FROM prepared
)
SELECT model, coalesce(band, 'unknown') AS length_band, count(*) AS n_rows,
    count(*) FILTER (label = prediction) AS n_correct, n_correct / n_rows AS accuracy
FROM decided LEFT JOIN bands USING (song_id) GROUP BY model, length_band
"""

WRITE_METRICS_DOCUMENTS = f"""
WITH {VALID_PREDICTIONS_CTE}, {ranking_metrics_ctes("decided")}, summary AS (
    SELECT model, {CLASSIFICATION_METRICS}, auc_roc
    FROM (SELECT model, {CONFUSION_COUNTS} FROM run_predictions GROUP BY model)
    LEFT JOIN ranking USING (model)
)
SELECT model, n_rows, if(n_rows > 1, round(COLUMNS(* EXCLUDE (model, n_rows)), 4), NULL),
    n_rows <= 1 AS evaluation_skipped,
    if(n_rows <= 1, 'single_row_smoke_test', NULL) AS evaluation_reason
FROM summary
"""

PREDICTION_PREVIEW = """
SELECT DISTINCT ON (model) model, least(count(*) OVER (PARTITION BY model), 1000) AS n_lines,
    song_id, label, prediction, score
FROM run_predictions
ORDER BY model, song_id, label NULLS LAST, prediction NULLS LAST, score NULLS LAST
"""
