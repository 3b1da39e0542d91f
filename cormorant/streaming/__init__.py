"""Structured Streaming sources, sinks and the streaming jobs built on them."""
