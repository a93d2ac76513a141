"""Bound table scans and sinks."""
