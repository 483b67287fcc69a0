SELECT * EXCLUDE (imported_at) FROM trimmed
