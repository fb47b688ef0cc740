"""Column expressions for tokenizing text and serializing index entries as lines."""
