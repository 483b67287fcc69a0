-- The country dimension.
SELECT 1 + rank() OVER (ORDER BY content.country) AS country_key, min(country) AS country_name
FROM kept
WHERE content.country <> 'UNKNOWN'
GROUP BY content.country
UNION ALL SELECT 1, 'Unknown'
