"""Prepare text corpora and embeddings for language model training.

Spark handles partitioning and shuffles; within each task, NumPy and Arrow process batches of
bounded size. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
