"""Structured Streaming jobs over arriving flow rows and export lines."""
