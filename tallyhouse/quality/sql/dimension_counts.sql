SELECT * EXCLUDE (missing_keys) FROM dimension_coverage
