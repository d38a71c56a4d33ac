"""Preparing text corpora for training language models: extraction, filters, deduplication and tokenisation.

Every operator takes and returns DataFrames. Unless its docstring says otherwise, it gives one row for each input
row, repeated ones included, reads a null text as an empty one, and keeps the input's columns, except those that
are named like one of its results, which it replaces. An empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
