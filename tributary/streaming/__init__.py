"""Structured Streaming jobs over the topic."""
