"""Data sources and sinks: raw files, persisted tables and shared scratch storage."""
