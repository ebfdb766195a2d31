"""General relational operators the warehouse composes: deduplication,
quarantine, dense keys, latest-state selection, interval expansion and
point-in-time lookups."""
