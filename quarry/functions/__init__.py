"""Column expressions for parsing landed payloads: bus JSON events and CSV text lines."""
