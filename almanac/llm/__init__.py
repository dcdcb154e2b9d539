"""Operators for preparing a language-model training corpus.

Spark handles partitioning and shuffles; within each task, NumPy and Arrow process one bounded batch at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
