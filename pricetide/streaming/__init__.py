"""Structured Streaming jobs that incrementally update stored tables as price lines arrive."""
