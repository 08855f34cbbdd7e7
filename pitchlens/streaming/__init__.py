"""Structured Streaming ingestion of appended pitch rows."""
