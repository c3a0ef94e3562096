"""Hooks for user-defined Python logic: per row, per group, per closed window and per key.

Spark handles partitioning, ordering and state; user code receives one row, summary or key at a time.
"""
