"""Structured Streaming jobs over the online order-line event feed."""
