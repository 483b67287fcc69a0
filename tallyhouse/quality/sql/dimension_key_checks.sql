SELECT * FROM dimension_coverage
