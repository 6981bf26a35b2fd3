"""Trace sewer overflow discharges down river networks and track their history with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
