"""Structured Streaming jobs that recover from restarts and never drop late data."""
