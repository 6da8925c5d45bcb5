"""Generate synthetic payer data at any scale and inject data quality defects."""
