SELECT staging_id AS source_staging_id, content.invoice_no, min(buyer) OVER invoice AS customer_id
FROM (SELECT *, nullif(content.customer_id, 'UNKNOWN') AS buyer FROM kept)
WHERE content.invoice_no IS NOT NULL
WINDOW invoice AS (PARTITION BY content.invoice_no)
QUALIFY buyer IS NULL AND min(buyer) OVER invoice = max(buyer) OVER invoice
