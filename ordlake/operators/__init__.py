"""DataFrame operators: quality rules, star enrichment, metrics, profiling, parsing."""
