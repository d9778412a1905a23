"""Batch pipeline across the raw, trusted and refined zones, and maintenance of the trusted table."""
