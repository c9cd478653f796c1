"""Synthetic test data, pure-Python reference implementations of the jobs, and comparison helpers."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
