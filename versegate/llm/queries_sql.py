"""DuckDB equivalents of the corpus queries expressible in plain SQL, used as references in tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10
"""

RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^ \t-\r]')) AS lines
    FROM documents
), running AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM running WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[0-9[:punct:]]')) AS n_not_letters,
        len(list_filter(words, lambda w: w = upper(w) AND w <> lower(w))) AS n_capital_words,
        strlen(array_to_string(lines, '')) AS line_bytes,
        strlen(array_to_string(list_distinct(lines), '')) AS distinct_line_bytes
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND n_symbols <= 0.2 * n_words AND n_not_letters <= 0.5 * word_chars
        AND n_capital_words <= 0.4 * n_words
        AND line_bytes - distinct_line_bytes <= 0.3 * line_bytes AS kept
FROM measured
"""
