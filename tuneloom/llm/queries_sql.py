"""Independent DuckDB SQL reference implementations of some of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DEDUP = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW same AS (PARTITION BY text)
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS content
    FROM placed),
judged AS (
    SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY content) AS copied
    FROM windows),
covered AS (
    SELECT *, bool_or(copied) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one),
roots AS (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size, doc_id = component_id AS kept
FROM sizes JOIN roots USING (doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages),
judged AS (SELECT *, strlen(payload) >= 1000 AND page_id <> response AS revisit FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisit, 'revisit', 'response') AS record_type, if(revisit, response, NULL) AS refers_to
FROM judged
"""
