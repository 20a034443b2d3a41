"""Prepare text corpora for language model training: cleaning, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its task code without this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
