"""Structured Streaming queries that incrementally update tables with exactly-once semantics across restarts."""
