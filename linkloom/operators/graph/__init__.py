"""Algorithms on a directed multigraph, represented as a ``(src, dst)`` edge list."""
