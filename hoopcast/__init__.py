"""Basketball ratings, matchup features and win-probability forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
