"""Batch jobs that write tables, files or messages."""
