"""Recession early warning on Apache Spark, from raw indicator files to dashboard tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few executor-side NumPy helpers are serialized with their tasks and the
# package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
