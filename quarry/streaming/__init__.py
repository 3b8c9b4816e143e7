"""Structured Streaming jobs and helpers: bus ingestion, windowed counts, incremental totals."""
