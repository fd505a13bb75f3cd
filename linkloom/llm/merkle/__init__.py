"""Merkle trees that provide a root hash per dataset and a compact inclusion proof per row."""
