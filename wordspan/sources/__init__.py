"""Readers and writers for input tables, text file directories and index stores."""
