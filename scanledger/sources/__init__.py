"""Readers for the source tables and for files landed by upstream systems."""
