"""Reusable DataFrame operators: reshaping, merging, period pairing, key checks."""
