"""Recommend articles to editors and evaluate the recommendations."""
