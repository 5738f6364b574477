"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that return corpus rows pass all
other columns through, and any column that an operator adds overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so the executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
