"""Structured Streaming versions of the ingest, feature and pricing jobs."""
