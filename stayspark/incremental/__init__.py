"""Persisted tables updated incrementally in numbered batches by a scheduled or streaming job.

Each reading is merged into running aggregates once, so a batch never reprocesses earlier readings.
Every commit is keyed by its batch ID, which makes replaying a batch idempotent.
"""
