-- Every staged row with its place among the rows of equal content.
SELECT *, count(*) OVER equals AS copy_no, min(staging_id) OVER equals AS kept_id
FROM labelled
WHERE origin = 'stored'
WINDOW equals AS (PARTITION BY content ORDER BY staging_id)
