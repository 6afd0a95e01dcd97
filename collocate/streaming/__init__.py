"""Structured Streaming jobs over the load log."""
