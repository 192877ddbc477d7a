"""Incrementally maintained tables.

Each merge touches only the data its load affects and is idempotent, so it can safely be repeated
or retried after an interruption.
"""
