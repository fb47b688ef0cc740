"""Building and storing indexes from raw text."""
