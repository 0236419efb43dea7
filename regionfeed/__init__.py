"""Per-region timelines of emergency text alerts, built with PySpark.

See the README for the package layout and ``regionfeed.plans`` for the end-to-end jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package does not
# need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
