-- The delivered rows that are new: nothing equal is staged or was delivered earlier.
SELECT *
FROM labelled
QUALIFY origin = 'incoming'
    AND row_number() OVER (PARTITION BY content ORDER BY origin DESC, imported_at, staging_id) = 1
