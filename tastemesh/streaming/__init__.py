"""Structured Streaming jobs that keep a stored dataset up to date and serve requests from it."""
