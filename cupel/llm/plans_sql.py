"""DuckDB reference queries for the corpus plans whose results can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
),
boilerplate AS (
    SELECT trimmed, true AS is_removed FROM lines WHERE trimmed != ''
    GROUP BY trimmed HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(is_removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

SHINGLE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(
        text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
),
windows AS (
    SELECT *, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n_words - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id != y.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
