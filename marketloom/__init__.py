"""Customer segmentation, lead scoring and product recommendation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so NumPy routines are serialized with their task closures and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
