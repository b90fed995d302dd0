"""Operators of a training-data pipeline: filtering, dedup, mixing, tokens, archives and search."""
