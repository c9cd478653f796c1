"""Structured Streaming jobs that incrementally update targets as records and pages arrive."""
