"""DataFrame transformations for indexing, searching and analysing text."""
