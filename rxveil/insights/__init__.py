"""Governed natural-language question answering and audit logging."""
