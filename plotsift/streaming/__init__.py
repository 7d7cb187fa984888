"""Structured Streaming jobs that incrementally update stored results from the input feeds."""
