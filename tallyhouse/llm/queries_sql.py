"""DuckDB equivalents of the corpus queries, limited to the columns expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
)"""

ADD_ONE_SCORES = f"""
WITH RECURSIVE crc(doc_id, step, bits) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (
        SELECT *, xor(bits, if(step % 8 = 0, ascii((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed
        FROM crc WHERE step < 8 * length(doc_id::VARCHAR)
    )
), tokens AS (
    SELECT doc_id, xor(bits, 4294967295) % 7 = 2 AS held_out,
        unnest(list_append({_WORDS_SQL}, '')) AS token
    FROM documents JOIN crc USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known,
    (SELECT coalesce(sum(times), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(times, 0) + 1) / (SELECT coalesce(sum(times), 0) + count(*) + 1 FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

SOURCE_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER roomier - 2 * sum(source_size) OVER ())
        / sum(weight) OVER roomier AS level
    FROM sources WINDOW roomier AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

ARCHIVE_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)"""
