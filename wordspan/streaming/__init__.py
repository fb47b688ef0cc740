"""Structured Streaming jobs: live indexing, standing queries and search monitoring."""
