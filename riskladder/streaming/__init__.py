"""Structured Streaming queries that incrementally update tables as applications and predictions arrive."""
