"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with its own general
interface. ``catalog`` applies each of them to the tables of a folder. Functions that run on the
executors are pickled by value, so executors can run them without this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
