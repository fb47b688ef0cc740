"""Incremental maintenance of stored corpora and indexes."""
