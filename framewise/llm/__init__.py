"""Preparing text corpora for training language models, as Spark jobs.

One module per operation: packing, near-duplicate and repeated-passage
removal, sharding, mixing, web archives, licence scans, quality scoring and
rules, and exact nearest-neighbour search over binary codes.

Functions that run in Python workers are pickled by value, so executors need
numpy, pandas and the libraries named in each module, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
