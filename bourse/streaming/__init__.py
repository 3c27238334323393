"""Structured Streaming jobs over the trade and bar feeds."""
