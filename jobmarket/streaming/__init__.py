"""Structured Streaming jobs over a stream of raw search responses."""
