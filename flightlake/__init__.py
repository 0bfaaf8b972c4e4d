"""Batch and streaming jobs for aircraft state vectors, written for Apache Spark."""

__version__ = "0.1.0"
