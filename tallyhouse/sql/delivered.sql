-- Each distinct delivered line in upper case, with the first time that it was imported.
SELECT content.*, transaction_status, data_quality_flag, net, min(imported_at) AS imported_at
FROM labelled
WHERE origin = 'incoming'
GROUP BY ALL
