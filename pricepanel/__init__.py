"""Turn messy published fuel price, tax and distance reports into one clean panel with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
