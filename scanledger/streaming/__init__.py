"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each job processes the files added since its last run for the same `target`, at most
`files_per_batch` per micro-batch, and returns its table. With `follow` it keeps running instead,
using `every` as the trigger interval.
"""
