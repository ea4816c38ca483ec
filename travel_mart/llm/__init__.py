"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. :mod:`travel_mart.llm.queries` applies each
operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
