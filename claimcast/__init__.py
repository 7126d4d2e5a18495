"""Warranty claim analytics on Spark: claim risk scoring, cost forecasting and reporting."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used inside tasks by value, so executors need NumPy, pandas and Arrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
