"""Remove passages that appear in an earlier document, using a distributed suffix sort.

``doubling`` sorts suffixes by prefix doubling. Sorting one suffix per byte would shuffle about 60
times the corpus size, so ``segments`` first deduplicates the text and filters out text that
provably occurs only once. ``removal`` combines the two steps.
"""
