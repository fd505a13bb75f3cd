"""Structured Streaming jobs that incrementally update stored tables as dump data arrives."""
