"""DuckDB reference implementations of the query logic that SQL can express. Tests compare the queries to these."""

EXACT_TOP_MATCHES = """
WITH impacts AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS impact
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.impact, other.impact)::BIGINT AS score
    FROM impacts AS asked JOIN impacts AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

MAIN_LICENSE_NAMES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM texts
), places AS (
    SELECT doc_id, start, CASE
        WHEN word = 'gnu' AND lead(word) OVER reading = 'general' AND lead(word, 2) OVER reading = 'public'
            AND lead(word, 3) OVER reading = 'license' THEN 'gpl'
        WHEN word IN ('apache', 'mit') AND lead(word) OVER reading = 'license' THEN word
        WHEN word = 'cc' AND lead(word) OVER reading = 'by' THEN 'cc-by'
    END AS label
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
