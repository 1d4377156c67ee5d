"""Structured Streaming jobs for the incremental loads."""
