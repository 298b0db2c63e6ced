"""DuckDB reference SQL for the experiment metrics queries."""

_NUMERIC_COLUMNS = ", ".join(
    f"""if(json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        (record ->> '$.{name}')::DOUBLE, NULL) AS {name}"""
    for name in (
        "f1_weighted",
        "f1_macro",
        "f1_explicit",
        "accuracy",
        "auc_roc",
        "train_time_s",
    )
)

# Defines the CTEs ``documents`` (one row per folder) and ``records`` (their typed records).
RECORDS_CTE = f"""documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document
    FROM (
        SELECT folder, count(*) FILTER (file_name LIKE 'part-%') AS n_files,
            string_agg(content, chr(10) ORDER BY file_name) FILTER (file_name LIKE 'part-%') AS body
        FROM metric_files GROUP BY folder
    )
), candidates AS (
    SELECT folder, CASE
        WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]')
        ELSE [document]
    END AS items FROM documents
), records AS (
    SELECT folder, position,
        if(json_type(record, '$.model') = 'VARCHAR', record ->> '$.model', NULL) AS model,
        {_NUMERIC_COLUMNS}
    FROM (
        SELECT folder, unnest(items) AS record, generate_subscripts(items, 1) AS position
        FROM candidates
    ) WHERE json_type(record) = 'OBJECT'
)"""

READ_METRICS_DOCUMENTS = rf"""
WITH {RECORDS_CTE}
SELECT folder, n_files, CASE
    WHEN n_files = 0 THEN 'missing'
    WHEN regexp_full_match(coalesce(body, ''), '[ \t-\r]*') THEN 'empty'
    WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN 'ok'
    ELSE 'invalid'
END AS status, (SELECT count(*) FROM records WHERE records.folder = documents.folder) AS n_records
FROM documents
"""

REPORT_MODEL_COMPARISON = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT ON (folder) folder, count(*) OVER (PARTITION BY folder) AS n_records, model,
    coalesce(accuracy, 0) AS accuracy, coalesce(f1_weighted, 0) AS f1_weighted,
    coalesce(f1_macro, 0) AS f1_macro, coalesce(auc_roc, 0) AS auc_roc
FROM records ORDER BY folder, coalesce(f1_weighted, 0) DESC, position
"""

MODEL_LEADERBOARD = f"""
WITH {RECORDS_CTE}, best AS (
    SELECT DISTINCT ON (model) *, count(*) OVER (PARTITION BY model) AS n_records
    FROM records WHERE model IS NOT NULL
    ORDER BY model, coalesce(f1_weighted, 0) DESC, folder, position
)
SELECT model, rank() OVER (ORDER BY coalesce(f1_weighted, 0) DESC) AS place, n_records, folder,
    f1_weighted, f1_macro, f1_explicit, accuracy, auc_roc, train_time_s
FROM best
"""
