"""Data sources and sinks: extracts, scratch storage and published tables."""
