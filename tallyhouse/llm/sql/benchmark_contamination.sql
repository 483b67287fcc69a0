WITH texts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        item_id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
),
item_windows AS (
    SELECT item_id, size, unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0)
),
document_windows AS (
    SELECT
        row_id,
        unnest(range(1, len(words) - size + 2)) AS place,
        unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM texts WHERE NOT is_item)
),
hits AS (
    SELECT row_id, item_id, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (run)
)
SELECT
    any_value(doc_id) AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id
