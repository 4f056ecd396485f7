"""Structured Streaming versions of the loads, and tables updated continuously from the feed."""
