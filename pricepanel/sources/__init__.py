"""Readers and writers for input tables, raw pages, workbooks, CSV, JSON and persisted tables."""
