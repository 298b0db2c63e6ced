"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

WHITE_SPACE = (
    r"\t\n\x{0b}\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
SPLIT = "if(('0x' || substr(md5(text), 1, 8))::BIGINT % 100 < 80, 'train', 'test')"
TOKENS = r"list_filter(regexp_split_to_array(lower(text), '[ \t-\r]'), lambda piece: piece <> '')"

_NORMALIZED_FLAG = (
    f"lower(regexp_replace(explicit, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'))"
)
LABEL = f"""CASE
    WHEN {_NORMALIZED_FLAG} IN ('1', 'true', 'yes', 'explicit', 'e') THEN 1
    WHEN {_NORMALIZED_FLAG} IN ('0', 'false', 'no', 'non-explicit', 'non explicit', 'clean', 'ne') THEN 0
END"""

# DuckDB's case mapping is one-to-one, but Unicode lowercases a dotted capital I to two code points.
LOWER_TEXT = "lower(replace(text, chr(304), 'i' || chr(775)))"
CLEAN_TEXT = rf"""trim(regexp_replace(regexp_replace(regexp_replace(
    coalesce({LOWER_TEXT}, ''),
    '\[[^\n]*?\]', ' ', 'g'),
    '(http|www)[^{WHITE_SPACE}]+', ' ', 'g'),
    '[^a-z0-9''\x{{c0}}-\x{{ff}}]+', ' ', 'g'), ' ')"""

PREPARED_CTE = """prepared AS (
    SELECT 'train' AS split, * FROM train_lyrics UNION ALL SELECT 'test', * FROM test_lyrics
)"""

CONFUSION_COUNTS = """count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def cleaning_ctes(raw_table: str = "songs_raw") -> str:
    """Build the ``cleaned`` (all rows), ``usable`` (valid) and ``corpus`` (deduplicated) CTEs."""
    return f"""cleaned AS (
    SELECT *, if(clean_text = '', 0, len(string_split(clean_text, ' ')))::INT AS n_words
    FROM (SELECT *, {CLEAN_TEXT} AS clean_text, {LABEL} AS label FROM {raw_table})
), usable AS (
    SELECT * REPLACE (clean_text AS text) FROM cleaned WHERE label IS NOT NULL AND n_words >= 5
), corpus AS (
    SELECT DISTINCT ON (text) text, song_id, label, {SPLIT} AS split
    FROM usable ORDER BY text, song_id NULLS LAST, label
)"""


def words(cte_name: str, songs_table: str) -> str:
    """Build a CTE that explodes lyrics into ``song_id``, ``token`` and 1-based index ``place``."""
    return f"""{cte_name} AS (
    SELECT song_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT song_id, {TOKENS} AS tokens FROM {songs_table})
)"""


def mean_vectors_cte(
    cte_name: str, tokens_table: str, key: str = "song_id", weight: str = "1"
) -> str:
    """Build a CTE with each key's in-vocabulary token count ``n_known`` and mean ``vector``."""
    return f"""{cte_name} AS (
    SELECT {key}, any_value(n)::INT AS n_known, list(mean ORDER BY axis) AS vector
    FROM (
        SELECT {key}, axis, count(*) AS n, avg(number * weight) AS mean
        FROM (
            SELECT {key}, {weight} AS weight, unnest(vector)::DOUBLE AS number,
                generate_subscripts(vector, 1) AS axis
            FROM {tokens_table} JOIN token_vectors USING (token)
        ) GROUP BY ALL
    ) GROUP BY ALL
)"""


def ranking_metrics_ctes(scores_table: str) -> str:
    """Build the ``per_score`` (label counts) and ``ranking`` (ROC AUC per ``model``) CTEs."""
    return f"""per_score AS (
    SELECT model, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
    FROM {scores_table} WHERE label IN (0, 1) AND isfinite(score) GROUP BY ALL
), ranking AS (
    SELECT model, sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative,
        sum(pos * (up_to_here - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc_roc
    FROM (SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score) AS up_to_here FROM per_score)
    GROUP BY model
)"""


_F1_EXPLICIT = safe_divide("2 * tp", "2 * tp + fp + fn")
_F1_CLEAN = safe_divide("2 * tn", "2 * tn + fp + fn")


def _weighted(explicit_metric: str, clean_metric: str) -> str:
    return f"({explicit_metric} * (tp + fn) + {clean_metric} * (tn + fp)) / nullif(tp + fp + fn + tn, 0)"


# Summary metrics computed from the CONFUSION_COUNTS columns.
CLASSIFICATION_METRICS = f"""tp + fp + fn + tn AS n_rows,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    {_weighted(safe_divide("tp", "tp + fp"), safe_divide("tn", "tn + fn"))} AS precision_weighted,
    {_weighted(safe_divide("tp", "tp + fn"), safe_divide("tn", "tn + fp"))} AS recall_weighted,
    {_weighted(_F1_EXPLICIT, _F1_CLEAN)} AS f1_weighted,
    if(tp + fn > 0 AND tn + fp > 0, ({_F1_EXPLICIT} + {_F1_CLEAN}) / 2, NULL) AS f1_macro,
    if(tp + fn > 0, {_F1_EXPLICIT}, NULL) AS f1_explicit,
    if(tn + fp > 0, {_F1_CLEAN}, NULL) AS f1_not_explicit"""
