"""Streaming ingestion and incremental maintenance of the mart and merged tables."""
