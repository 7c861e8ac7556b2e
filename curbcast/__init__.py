"""Hourly taxi demand forecasting by zone on Spark, from monthly trip files to a served seven-day forecast."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
