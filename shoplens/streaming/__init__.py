"""Structured Streaming jobs over arriving order lines and status events."""
