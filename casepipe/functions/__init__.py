"""Shared column expressions for handling dates, names, codes and outcomes consistently across jobs."""
