"""Search log analysis of corpus coverage and store performance."""
