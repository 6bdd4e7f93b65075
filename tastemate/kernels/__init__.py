"""Vectorized helpers that run inside Spark tasks on Arrow batches.

They are pickled by value with each task, so executors need NumPy, pandas and Arrow but do not need this package
installed. To keep it that way, they must import only plain constants from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
