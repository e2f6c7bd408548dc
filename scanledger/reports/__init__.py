"""Periodic reports on reading times, equipment use, doctors and organisations."""
