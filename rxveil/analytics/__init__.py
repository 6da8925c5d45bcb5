"""Enrollment, spend and risk metrics."""
