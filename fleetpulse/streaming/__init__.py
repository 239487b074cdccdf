"""Structured Streaming jobs: apply change rows to tables as they arrive."""
