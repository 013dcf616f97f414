"""NumPy routines that run inside Spark tasks, on batches and groups of bounded size.

They are pickled by value, so the library does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
