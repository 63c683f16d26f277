"""Structured Streaming versions of the ingestion and metric jobs."""
