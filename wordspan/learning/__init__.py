"""Spark ML models trained on the corpus, the search log and relevance judgments."""
