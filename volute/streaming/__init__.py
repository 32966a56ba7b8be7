"""Structured Streaming jobs that incrementally update stored tables and converge to the batch results."""
