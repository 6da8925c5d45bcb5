"""Batch jobs that keep stored tables up to date. Each is safe to rerun after an interruption."""
