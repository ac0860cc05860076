"""Structured Streaming validation queries with checkpoint recovery."""
