"""Data quality scoring, pseudonymisation and governed reporting for health-payer data on Spark."""

__version__ = "0.1.0"
