"""DuckDB SQL equivalents of the MD5-based sampling queries."""

from versegate.queries.shared_sql import PREPARED_CTE, SPLIT

SPLIT_BY_TEXT_HASH = (
    f"WITH {PREPARED_CTE} SELECT song_id, label, {SPLIT} AS split FROM prepared"
)

LIMIT_TRIAL_ROWS = """
SELECT song_id, (row_number() OVER (ORDER BY md5(text), song_id))::INT AS position, text, label
FROM test_lyrics QUALIFY position <= 1000
"""
