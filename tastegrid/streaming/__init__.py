"""Structured Streaming jobs over the live post feed."""
