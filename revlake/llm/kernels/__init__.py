"""The array work that the corpus operators do inside their tasks, on NumPy and Arrow.

This code is sent along with the tasks, so executors need no copy of the package. What is broadcast is not sent
that way, and therefore consists of plain dictionaries and arrays.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
