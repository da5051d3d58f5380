"""Continuous versions of the sales and inventory jobs (Structured Streaming)."""
