"""Dashboard data marts and their shared study-level lookups."""
