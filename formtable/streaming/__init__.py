"""Structured Streaming versions of the upkeep jobs."""
