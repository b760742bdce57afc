"""Operators that turn raw text collections into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame. ``jobs`` applies
them to the ``documents`` table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
