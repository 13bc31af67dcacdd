"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its Python UDFs are pickled by value, so the
executors need only NumPy, PyArrow, pandas and xxhash installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
