"""Spark-native engine for company-by-year ownership panels.

Executor-side Python (CSV record splitting, Stata codecs, model clients) is
pickled by value, so the package need not be installed on the executors.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
