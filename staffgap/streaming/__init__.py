"""Structured Streaming jobs that keep report inputs current as records arrive."""
