"""Source schemas, readers and writers for event shards, JSON Lines feeds and CSV files."""
