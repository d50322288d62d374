"""Table maintenance: merges, repairs, time travel, compaction and version expiry."""
