"""Structured Streaming jobs over the article feed."""
