"""Queries that read, write, search and validate the two index stores."""
