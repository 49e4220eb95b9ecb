"""Structured Streaming jobs over the sales feed and stock movements."""
