"""Readers that parse published files into raw rows, keeping all source columns as strings."""
