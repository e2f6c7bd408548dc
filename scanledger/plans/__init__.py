"""Refresh plans that orchestrate jobs and their dependencies."""
