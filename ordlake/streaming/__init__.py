"""Structured Streaming versions of the landing, quality and metric jobs."""
