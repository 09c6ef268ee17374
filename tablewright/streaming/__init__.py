"""Structured Streaming jobs over arrival-ordered feeds."""
