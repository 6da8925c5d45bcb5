"""Detect, count and trace data-quality issues in the raw sources."""
