"""Array routines that run inside tasks, on Arrow batches.

They are pickled by value, so executors need NumPy, PyArrow and `tokenizers` but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
