"""Structured Streaming jobs over corpus deliveries and the search log."""
