"""Streaming jobs that update stored tables incrementally and handle out-of-order input."""
