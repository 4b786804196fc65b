"""Clustering-based anomaly detection for network connections, in batch and streaming, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task code by value so executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
