"""Structured Streaming ingestion jobs with exactly-once semantics across restarts."""
