"""Text corpus preparation for language model training: filtering, deduplication and formatting."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
