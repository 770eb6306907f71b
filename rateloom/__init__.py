"""Spark jobs that turn health insurers' negotiated rates into analysis-ready price tables."""

import sys

from pyspark import cloudpickle

# Pickle helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
