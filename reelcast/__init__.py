"""Reelcast: engagement prediction for movie ratings, from raw files to scored requests, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
