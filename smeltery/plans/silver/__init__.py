"""Silver: typed, deduplicated and joined data."""
