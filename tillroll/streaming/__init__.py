"""Structured Streaming versions of the daily jobs.

Each stream keeps its progress in a checkpoint and writes every micro-batch
idempotently (the batch's output partitions are replaced, never appended), so
a query stopped and restarted from its checkpoint neither loses nor repeats
rows.
"""
