"""Search keyword revenue attribution for hit-level web logs, on Spark."""

import sys

from pyspark import cloudpickle

from clickledger.schema import MissingColumnsError
from clickledger.settings import ARRIVAL, EVENT_TIME, Settings

# Pickle the few executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ARRIVAL", "EVENT_TIME", "MissingColumnsError", "Settings"]
