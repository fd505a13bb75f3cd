"""Spark jobs that build link graphs, editor histories and recommendations from wiki dumps."""

__version__ = "0.1.0"
