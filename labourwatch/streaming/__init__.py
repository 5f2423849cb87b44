"""Structured Streaming jobs over landed pages and the version log."""
