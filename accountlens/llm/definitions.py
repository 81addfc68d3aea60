"""DuckDB reference queries for the jobs that can be expressed in SQL. Tests compare job output against them."""

LINE_DEDUP_MANIFEST_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL
    SELECT false, NULL, doc_id, text FROM documents
),
split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS first
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
windows AS (SELECT * EXCLUDE (words), array_to_string(words[first:first + width - 1], ' ') AS passage FROM starts),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.first, found.first + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT found.is_item
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
"""
