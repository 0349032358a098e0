"""Derive entity tables from Spark listener events using aggregations and joins instead of log replay.

Work is partitioned by log and task, stage or job, so even a single very large log is distributed across
the cluster. Every derivation selects the first or last event by position, so duplicate lines have no effect.
"""
