"""Load, audit and forecast a fund's daily purchases and redemptions on Apache Spark."""

import sys

from pyspark import cloudpickle

from tidebook.config import ModelSettings, Timeline, TreeSettings

__all__ = ["ModelSettings", "Timeline", "TreeSettings"]

# Pickle the few executor-side functions by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
