"""Corpus statistics and structure analysis."""
