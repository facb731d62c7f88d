"""Build validated sales deals from a shop's orders and sync them to a CRM using Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the small amount of task-side Python by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
