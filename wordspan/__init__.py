"""Positional text indexing and exact phrase search on Apache Spark."""

__version__ = "0.1.0"
