"""Readers and writers: declared schemas, input tables, stored tables, models and CSV exports."""
