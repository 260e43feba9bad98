"""Array algebra and neural network scoring and training on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are serialized with each task. Executors need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
