"""Structured Streaming jobs over arriving extracts and web-form posts."""
