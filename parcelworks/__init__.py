"""Wrangling, statistics and valuation models for property rolls and sales, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with the task closure and the
# package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
