"""Feature engineering and multi-horizon electricity price forecasting on Spark."""

import sys

from pyspark import cloudpickle

# Serialize this package by value so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
