"""Structured Streaming counterparts of the batch results."""
