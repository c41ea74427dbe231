"""Structured Streaming jobs: cleaning, running counts, hotspots, windows, deduplication and landing files."""
