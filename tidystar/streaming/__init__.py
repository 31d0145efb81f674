"""Structured Streaming versions of the ticket jobs."""
