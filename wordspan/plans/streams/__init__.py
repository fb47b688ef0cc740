"""Streaming jobs that run until all available input has been processed."""
