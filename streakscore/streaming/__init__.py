"""Structured Streaming jobs over the tablet answer feed."""
