"""Structured Streaming jobs that update tables incrementally as actions arrive."""
