"""Structured Streaming versions of the landing and price jobs."""
