"""Reference queries for the operators expressible in SQL, written for DuckDB against a ``documents`` view."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), paired AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM paired WHERE next_word IS NOT NULL OR n_words = 1
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reaches FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON reaches = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reaches) AS component_id, doc_id = min(reaches) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = """
WITH spelled AS MATERIALIZED (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, place, md5_number(substr(digits, 2 * place + 1, 800)) AS content
    FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS place FROM spelled)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    SELECT *, lag(place + 400) OVER (PARTITION BY doc_id ORDER BY place) AS covered
    FROM (SELECT doc_id, place FROM repeated UNION ALL SELECT doc_id, n_bytes FROM spelled)
    QUALIFY covered IS NULL OR covered < place
), kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (place < n_bytes) AS n_spans,
        string_agg(substr(digits, 2 * coalesce(covered, 0) + 1, 2 * (place - coalesce(covered, 0))), '' ORDER BY place)
            AS digits
    FROM gaps JOIN spelled USING (doc_id)
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - strlen(digits) // 2 AS n_removed, n_spans, sha256(unhex(digits)) AS kept_sha256
FROM kept
"""
