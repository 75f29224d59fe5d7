"""Structured Streaming ingest of landing release files."""
