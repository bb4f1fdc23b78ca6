"""Structured Streaming forms of the ingestion, feature, health and rule jobs."""
