"""Preparation of text corpora for training language models.

Each module holds one operator over Spark DataFrames of documents or web
pages; ``jobs`` applies them, with production settings, to the tables of a
data folder.  Functions that run inside tasks are pickled by value, so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
