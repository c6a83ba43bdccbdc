"""Structured Streaming versions of the running aggregates (events and orders)."""
