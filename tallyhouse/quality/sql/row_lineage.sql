SELECT
    copies.staging_id, copies.kept_id AS kept_staging_id,
    CASE WHEN copies.copy_no > 1 THEN 'Duplicate' WHEN date_key IS NULL THEN 'Undated' ELSE 'Loaded' END AS fate,
    date_key
FROM copies LEFT JOIN keyed ON keyed.staging_id = copies.kept_id
