"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
