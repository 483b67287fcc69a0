WITH RECURSIVE texts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingle_sets AS (
    SELECT row_id, doc_id, list_distinct([
        array_to_string(words[first:first + 2], ' ')
        FOR first IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles
    FROM texts
),
members AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets WHERE doc_id IS NOT NULL
),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_id, other.row_id, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reachable.doc_id, links.partner FROM reachable JOIN links ON reachable.partner = links.doc_id
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingle_sets
LEFT JOIN (SELECT doc_id, min(partner) AS smallest FROM reachable GROUP BY doc_id) USING (doc_id)
