"""Structured Streaming jobs: cleaning, running totals, late-delivery flags,
deduplication and revision merges over delivered files."""
