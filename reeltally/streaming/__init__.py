"""Structured Streaming jobs over the catalog refresh feed."""
