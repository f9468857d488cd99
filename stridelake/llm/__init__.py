"""Prepare training data from a text corpus: filtering, deduplication, mixing, tokenizing and packing.

Operators read only the columns they reference, so other columns cannot cause name collisions. Null text is
always treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
