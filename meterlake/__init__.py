"""Batch and streaming jobs for household electricity meter data, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run inside tasks are shipped with the job and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
