"""Operators that prepare text corpora for training language models.

Every module holds one operator and the query that applies it to a folder of
tables. Nothing else in the package depends on this folder.
"""

import sys

from pyspark import cloudpickle

# Functions for the executors travel with their code, so that the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
