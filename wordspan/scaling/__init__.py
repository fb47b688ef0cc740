"""Skew-resistant joins, ordering operations and iterative algorithms."""
