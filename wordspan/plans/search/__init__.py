"""Document search and result presentation."""
