-- The dated, completed sales.
SELECT * FROM dated WHERE status = 'Completed'
