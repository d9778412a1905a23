"""Data quality checks, metrics and cleansing for the input tables."""
