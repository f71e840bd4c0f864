"""Incremental and streaming ingestion that keeps derived bar tables current."""
