"""DuckDB SQL reference implementations of selected corpus queries. Not designed to scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Connected components: ``classes`` maps ``ids`` to the min id reachable over symmetric ``links``.
_CLASSES = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
), classes AS (
    SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE id = r.id) AS n_links
    FROM reached r GROUP BY id
)"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE ids AS (
    SELECT doc_id AS id, [lower(word) FOR word IN {_WORDS}] AS words FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([words[n : n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))])
           AS shingle
    FROM ids
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles
), links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_CLASSES}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE ids AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM ids WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
               AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_CLASSES}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY payload) AS largest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM payloads"""

LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS is_dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''))
       AS kept_sha256
FROM judged GROUP BY doc_id"""
