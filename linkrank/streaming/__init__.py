"""Structured Streaming ingest of the edit feed and of dump lines."""
