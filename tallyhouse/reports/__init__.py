"""Standard business reports on the star schema, and stock adjustment analysis."""
