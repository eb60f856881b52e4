"""DuckDB SQL reference implementations of some example queries, used by the tests to compute expected results."""

from string import ascii_lowercase, ascii_uppercase

_WORD_POSITIONS_SQL = r"""
SELECT doc_id, n_words, unnest(words) AS word, unnest(range(n_words)) AS place
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, len(words) AS n_words FROM documents)"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, IF(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals"""

SUBSTRING_DEDUP_SQL = f"""
WITH placed AS ({_WORD_POSITIONS_SQL}
), windowed AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windowed
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT * REPLACE (translate(word, '{ascii_uppercase}', '{ascii_lowercase}') AS word) FROM ({_WORD_POSITIONS_SQL})
), paired AS (
    SELECT *, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM paired WHERE place + 2 <= n_words OR n_words = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id"""
