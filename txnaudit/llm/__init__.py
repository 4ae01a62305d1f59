"""Preparation of text corpora for training language models.

Each module holds one operator, a function from DataFrames to DataFrames;
`jobs` applies them to a folder of tables. Functions that run in Python workers
are shipped by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
