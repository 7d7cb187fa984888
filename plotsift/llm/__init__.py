"""Operators that turn a raw text corpus into training data. Nothing else in plotsift depends on them."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
