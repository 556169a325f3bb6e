"""Spark jobs that forecast finishing order from stored result pages."""

__version__ = "0.1.0"
