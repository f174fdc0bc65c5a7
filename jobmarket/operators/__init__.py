"""DataFrame operators: flattening, deduplication, enrichment, merge and aggregates."""
