"""Structured Streaming jobs: continuous windows, event streams and incremental state."""
