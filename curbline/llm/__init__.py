"""Operators for preparing language model training data from a table of texts.

Each operator reads only its documented columns, so inputs may have additional columns. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
