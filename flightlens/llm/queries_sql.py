"""Reference DuckDB SQL for the corpus queries that have a single exact result, used as a test oracle."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER claims AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER claims = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW claims AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM (SELECT node, len(words) AS length, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    WINDOW text AS (PARTITION BY node ORDER BY place)
    QUALIFY row_number() OVER text <= greatest(length - 4, 1)
), sets AS MATERIALIZED (
    SELECT node, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (node) GROUP BY node, doc_id
), postings AS MATERIALIZED (
    SELECT node, size, shingle FROM shingles JOIN sets USING (node)
), links AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(node, other) AS (
    SELECT node, node FROM sets
    UNION
    SELECT reached.node, links.neighbour FROM reached JOIN links ON links.node = reached.other
)
SELECT own.doc_id, own.size AS n_shingles, component_id, component_size
FROM sets own JOIN (
    SELECT reached.node, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN sets ON sets.node = reached.other
    GROUP BY reached.node
) USING (node)
"""

WARC_ROUND_TRIP_SQL = """
WITH ranked AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS hex_digest,
           row_number() OVER equal = 1 AS is_response,
           first_value(page_id) OVER equal AS response_id
    FROM pages
    WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substring(hex_digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
       ]), '') AS payload_digest,
       CASE WHEN is_response THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_response THEN response_id END AS refers_to
FROM ranked
"""

NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.value * other.value)::BIGINT AS score
    FROM components asked JOIN components other USING (axis)
    WHERE asked.vec_id % 100 = 0 AND asked.vec_id != other.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
