"""Structured Streaming jobs over log-line streams."""
