"""Spark batch and streaming jobs for optimistic transactions over a keyed balance table."""
