"""Operators that turn a raw text corpus into training data for language models.

Each module defines one DataFrame operator, and `queries` applies them to a folder of tables.
Operators read only the specified columns, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
