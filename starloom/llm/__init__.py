"""Operators that turn a raw corpus into training data for language models.

Each operator reads only its documented columns, such as `doc_id` and `text`. Functions that filter
or upsample documents preserve all input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
