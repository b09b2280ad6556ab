"""Silver layer: typed, cleaned records, deduplicated by business key."""
