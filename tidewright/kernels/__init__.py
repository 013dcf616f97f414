"""Small NumPy kernels that run inside Spark tasks on shuffled, bounded-size batches.

They are pickled by value, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
