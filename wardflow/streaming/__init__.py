"""Structured Streaming versions of the incremental study jobs."""
