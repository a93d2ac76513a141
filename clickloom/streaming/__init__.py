"""Structured Streaming jobs over the log collector's feed."""
