"""The few helpers that run as Python inside tasks, on Arrow batches.

They are pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
