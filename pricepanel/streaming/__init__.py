"""Structured Streaming jobs for landed pages, quotes, responses and panel rows.

Rows can arrive months late and must never be dropped, so watermarks cannot bound the state. State
that grows with history is therefore kept in append-only tables, from which each micro-batch reads
only the files covering its dates and areas. All writes are idempotent, which gives exactly-once
results when a micro-batch is replayed after a restart.

Each job takes a streaming DataFrame and a dedicated folder, processes all available input and
returns its result. If ``every`` is set to a trigger interval, such as ``"10 minutes"``, the job
keeps running instead.
"""
