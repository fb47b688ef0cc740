"""Batch jobs that read and write stores to build, search and maintain an index."""
