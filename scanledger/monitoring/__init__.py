"""Checks on the freshness and quality of the source data."""
