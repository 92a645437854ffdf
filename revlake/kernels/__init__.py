"""Kernels for operations that have no Spark built-in. They run on Arrow batches in Python workers.

Worker code has no dependencies on the rest of the library and is pickled by value with each task, so executors need
PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
