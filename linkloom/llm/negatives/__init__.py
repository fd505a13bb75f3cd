"""Hard negative mining: find the negatives a retrieval model most easily mistakes for positives."""
