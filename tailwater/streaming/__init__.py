"""Structured Streaming jobs that update tables incrementally as polls and alerts arrive."""
