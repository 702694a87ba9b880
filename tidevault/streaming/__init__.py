"""Streaming jobs that maintain tables incrementally and tolerate late or duplicate events."""
