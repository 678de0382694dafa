"""Structured Streaming ingest of landed bar files."""
