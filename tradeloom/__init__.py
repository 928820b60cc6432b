"""Build, validate and analyse bilateral trade panels with Apache Spark."""

import sys

from pyspark import cloudpickle

from tradeloom.config import Study, TradeSlice
from tradeloom.session import build_session

# Pickle the NumPy helpers used in tasks by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Study", "TradeSlice", "build_session"]
