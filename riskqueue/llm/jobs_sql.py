"""DuckDB reference queries for the corpus job columns that do not depend on a fitted model."""

WORD_SCORES_SQL = r"""
WITH RECURSIVE checksum(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(
        crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1)
    )
    FROM checksum WHERE step < 8 * length(doc_id::VARCHAR)
),
folds AS (
    SELECT doc_id, xor(arg_max(crc, step), 4294967295) % 10 = 0 AS held_out
    FROM checksum GROUP BY doc_id
),
lowered AS (
    SELECT doc_id, held_out, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents JOIN folds USING (doc_id)
),
tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM lowered
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(n, 0) + 0.1)::DOUBLE / (SELECT sum(n) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    CASE WHEN page_id = max(page_id) OVER equal THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(max(page_id) OVER equal, page_id) AS refers_to
FROM pages
WINDOW equal AS (PARTITION BY coalesce(html, ''))
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word_no FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""
